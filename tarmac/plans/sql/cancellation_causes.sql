-- Per year and cancellation code (NULL included): cancelled flights.
SELECT year, cancellation_code, count(*) AS n_cancelled
FROM flights
WHERE cancelled = 1
GROUP BY year, cancellation_code
