-- Top 15 origins by flight-weighted mean of yearly taxi-out means over 2009-2018, among origins
-- with at least 20000 flights.
WITH yearly AS (
  SELECT origin, year, count(*) AS n_flights, avg(taxi_out) AS avg_taxi_out, avg(taxi_in) AS avg_taxi_in
  FROM flights WHERE year BETWEEN 2009 AND 2018 AND origin IS NOT NULL
  GROUP BY origin, year),
merged AS (
  SELECT origin, CAST(sum(n_flights) AS BIGINT) AS n_flights,
         sum(coalesce(avg_taxi_out, 0) * n_flights) / nullif(sum(n_flights), 0) AS avg_taxi_out,
         sum(coalesce(avg_taxi_in, 0) * n_flights) / nullif(sum(n_flights), 0) AS avg_taxi_in
  FROM yearly GROUP BY origin),
r AS (
  SELECT *, CAST(row_number() OVER (ORDER BY avg_taxi_out DESC NULLS LAST, origin) AS INTEGER) AS rank
  FROM merged WHERE n_flights >= 20000)
SELECT origin, n_flights, avg_taxi_out, avg_taxi_in, rank FROM r WHERE rank <= 15
