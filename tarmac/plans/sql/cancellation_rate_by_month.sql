-- Cancellation rate per calendar month over 2009-2018.
SELECT CAST(month(fl_date) AS INTEGER) AS month,
       ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month(fl_date)] AS month_name,
       count(*) AS n_flights,
       CAST(coalesce(sum(CASE WHEN abs(cancelled) >= 'inf' THEN 0 ELSE cancelled END), 0) AS BIGINT) AS n_cancelled,
       100.0 * coalesce(sum(CASE WHEN abs(cancelled) >= 'inf' THEN 0 ELSE cancelled END), 0) / count(*) AS pct
FROM flights
WHERE year BETWEEN 2009 AND 2018 AND fl_date IS NOT NULL
GROUP BY month(fl_date)
