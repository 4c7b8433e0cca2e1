-- Per route, the month that splits its arrival delays so that both sides' means explain most variance.
WITH used AS (
  SELECT origin, dest, date_trunc('month', fl_date)::DATE AS month, arr_delay FROM flights
  WHERE origin IS NOT NULL AND dest IS NOT NULL AND fl_date IS NOT NULL AND NOT isnan(arr_delay)),
routes AS (
  SELECT origin, dest, var_pop(arr_delay) * count(*) AS squares FROM used
  GROUP BY origin, dest HAVING min(arr_delay) < max(arr_delay)),
splits AS (
  SELECT m.origin, m.dest, m.month, count(*) FILTER (u.month < m.month) AS n_before,
         count(*) FILTER (u.month >= m.month) AS n_after, avg(arr_delay) FILTER (u.month < m.month) AS avg_before,
         avg(arr_delay) FILTER (u.month >= m.month) AS avg_after,
         n_before * n_after / (n_before + n_after) * (avg_after - avg_before) ** 2 AS gain
  FROM (SELECT DISTINCT origin, dest, month FROM used) m JOIN used u ON u.origin = m.origin AND u.dest = m.dest
  GROUP BY m.origin, m.dest, m.month
  HAVING n_before >= 50 AND n_after >= 50 AND count(DISTINCT u.month) FILTER (u.month < m.month) >= 6
    AND count(DISTINCT u.month) FILTER (u.month >= m.month) >= 6),
best AS (SELECT *, max(gain) OVER (PARTITION BY origin, dest) AS top FROM splits)
SELECT origin, dest, month AS shift_month, n_before, n_after, avg_before, avg_after,
       gain / squares AS share_explained
FROM best JOIN routes USING (origin, dest) WHERE gain >= top * (1 - 1e-9)
QUALIFY row_number() OVER (PARTITION BY origin, dest ORDER BY month) = 1
