-- Top 15 origins by true mean taxi-out over 2009-2018, among origins with at least 20000 flights.
WITH merged AS (
  SELECT origin, count(*) AS n_flights, avg(taxi_out) AS avg_taxi_out, avg(taxi_in) AS avg_taxi_in
  FROM flights WHERE year BETWEEN 2009 AND 2018 AND origin IS NOT NULL
  GROUP BY origin),
r AS (
  SELECT *, CAST(row_number() OVER (ORDER BY avg_taxi_out DESC NULLS LAST, origin) AS INTEGER) AS rank
  FROM merged WHERE n_flights >= 20000)
SELECT origin, n_flights, avg_taxi_out, avg_taxi_in, rank FROM r WHERE rank <= 15
