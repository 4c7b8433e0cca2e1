-- Per year: rows, rows beyond the first of each group of equal ones, and rows that contradict themselves.
WITH checked AS (
  SELECT *, coalesce(cancelled = 1, false) AS is_cancelled,
         coalesce(carrier_delay, 0) + coalesce(weather_delay, 0) + coalesce(nas_delay, 0)
         + coalesce(security_delay, 0) + coalesce(late_aircraft_delay, 0) AS explained
  FROM flights),
counts AS (
  SELECT year, count(*) AS n_rows, count(*) FILTER (fl_date IS NULL) AS n_no_date,
         count(*) FILTER (year(fl_date) <> year) AS n_other_year,
         count(*) FILTER (is_cancelled AND arr_delay IS NOT NULL) AS n_cancelled_with_arrival,
         count(*) FILTER (cancellation_code IS NOT NULL AND NOT is_cancelled) AS n_code_not_cancelled,
         count(*) FILTER (coalesce(carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay) IS NOT NULL
                          AND (arr_delay IS NULL OR isnan(explained) OR isnan(arr_delay)
                               OR abs(explained - arr_delay) > 0.5)) AS n_cause_mismatch
  FROM checked GROUP BY year),
distinct_rows AS (SELECT year, count(*) AS n FROM (SELECT DISTINCT * FROM flights) GROUP BY year)
SELECT year, n_rows, n_rows - n AS n_repeats, n_no_date, n_other_year, n_cancelled_with_arrival,
       n_code_not_cancelled, n_cause_mismatch
FROM counts JOIN distinct_rows USING (year)
