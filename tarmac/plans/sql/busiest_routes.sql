-- Top 20 directed routes by flights over 2009-2018, all origins; means weighted by yearly flights.
WITH yearly AS (
  SELECT origin, dest, year, count(*) AS n_flights, avg(arr_delay) AS avg_arr_delay,
         sum(CAST(arr_delay >= 15 AS INTEGER)) AS n_delayed, sum(CASE WHEN abs(cancelled) >= 'inf' THEN 0 ELSE cancelled END) AS n_cancelled,
         avg(distance) AS avg_distance
  FROM flights WHERE year BETWEEN 2009 AND 2018 AND origin IS NOT NULL AND dest IS NOT NULL
  GROUP BY origin, dest, year),
merged AS (
  SELECT origin, dest, CAST(sum(n_flights) AS BIGINT) AS n_flights,
         sum(coalesce(avg_arr_delay, 0) * n_flights) / nullif(sum(n_flights), 0) AS avg_arr_delay,
         CAST(coalesce(sum(n_delayed), 0) AS BIGINT) AS n_delayed,
         CAST(coalesce(sum(n_cancelled), 0) AS BIGINT) AS n_cancelled,
         sum(coalesce(avg_distance, 0) * n_flights) / nullif(sum(n_flights), 0) AS avg_distance
  FROM yearly GROUP BY origin, dest),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY n_flights DESC, origin, dest) AS INTEGER) AS rank FROM merged)
SELECT origin, dest, origin || ' -> ' || dest AS route, n_flights, avg_arr_delay,
       100.0 * n_delayed / nullif(n_flights, 0) AS pct_delayed, n_cancelled, avg_distance, rank
FROM r WHERE rank <= 20
