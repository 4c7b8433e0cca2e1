-- Per origin and year: flights and total delay minutes by cause (NULL when all NULL).
SELECT origin, year, count(*) AS n_flights,
       sum(carrier_delay) AS sum_carrier_delay,
       sum(weather_delay) AS sum_weather_delay,
       sum(nas_delay) AS sum_nas_delay,
       sum(security_delay) AS sum_security_delay,
       sum(late_aircraft_delay) AS sum_late_aircraft_delay
FROM flights
GROUP BY origin, year
