-- Per directed route and year: flights, mean arrival delay, delayed, cancelled, mean distance.
SELECT origin, dest, year, count(*) AS n_flights, avg(arr_delay) AS avg_arr_delay,
       CAST(sum(CAST(arr_delay >= 15 AS INTEGER)) AS BIGINT) AS n_delayed,
       CAST(sum(CASE WHEN abs(cancelled) >= 'inf' THEN 0 ELSE cancelled END) AS BIGINT) AS n_cancelled,
       avg(distance) AS avg_distance
FROM flights
GROUP BY origin, dest, year
