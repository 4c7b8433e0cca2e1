-- Per carrier, distance band and year: flights, mean arrival delay and mean distance.
SELECT op_carrier,
       CASE WHEN distance < 500 THEN 'short (<500 mi)'
            WHEN distance < 1500 THEN 'medium (500-1500 mi)'
            ELSE 'long (>1500 mi)' END AS distance_bucket,
       year, count(*) AS n_flights, avg(arr_delay) AS avg_arr_delay, avg(distance) AS avg_distance
FROM flights
GROUP BY ALL
