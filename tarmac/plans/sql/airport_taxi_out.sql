-- Per origin and year: flights and mean taxi-out and taxi-in minutes.
SELECT origin, year, count(*) AS n_flights, avg(taxi_out) AS avg_taxi_out, avg(taxi_in) AS avg_taxi_in
FROM flights
GROUP BY origin, year
