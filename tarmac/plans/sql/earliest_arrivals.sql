-- Earliest arrival per day and airport from the busiest origin: trips of one flight, of two, and so on.
-- Forty flights are more than a day of trips can hold.
WITH RECURSIVE start AS (
  SELECT origin FROM flights WHERE origin IS NOT NULL GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1),
legs AS (
  SELECT fl_date, origin, dest,
         60 * floor(crs_dep_time / 100) + crs_dep_time - 100 * floor(crs_dep_time / 100) + dep_delay AS leaves,
         60 * floor(crs_arr_time / 100) + crs_arr_time - 100 * floor(crs_arr_time / 100) + arr_delay
         + CASE WHEN crs_arr_time < crs_dep_time THEN 1440 ELSE 0 END AS lands
  FROM flights WHERE coalesce(cancelled, 0) <> 1 AND fl_date IS NOT NULL AND dest IS NOT NULL),
timed AS (FROM legs WHERE NOT isnan(leaves) AND NOT isnan(lands)),
trips AS (
  SELECT fl_date, dest AS airport, min(lands) AS arrival_min, 1 AS n_flights
  FROM timed JOIN start USING (origin) GROUP BY fl_date, dest
  UNION ALL
  SELECT t.fl_date, l.dest, min(l.lands), max(t.n_flights) + 1
  FROM trips t JOIN timed l ON l.fl_date = t.fl_date AND l.origin = t.airport AND l.leaves >= t.arrival_min + 45
  WHERE t.n_flights < 40 GROUP BY t.fl_date, l.dest)
SELECT fl_date, airport, min(arrival_min) AS arrival_min, arg_min(n_flights, (arrival_min, n_flights)) AS n_flights
FROM trips WHERE airport <> (SELECT origin FROM start) GROUP BY fl_date, airport
