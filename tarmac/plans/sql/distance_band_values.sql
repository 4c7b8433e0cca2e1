-- Every distinct distance (NULL included) with its band and number of flights.
SELECT distance,
       CASE WHEN distance < 500 THEN 'short (<500 mi)'
            WHEN distance < 1500 THEN 'medium (500-1500 mi)'
            ELSE 'long (>1500 mi)' END AS distance_bucket,
       count(*) AS n_flights
FROM flights
GROUP BY distance
