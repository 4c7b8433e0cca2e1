-- Per year, month and weekday (1 Sunday .. 7 Saturday) of the flight date: flights and cancellations.
SELECT year,
       CAST(month(fl_date) AS INTEGER) AS month,
       CAST(dayofweek(fl_date) + 1 AS INTEGER) AS day_of_week,
       count(*) AS n_flights,
       CAST(sum(CASE WHEN abs(cancelled) >= 'inf' THEN 0 ELSE cancelled END) AS BIGINT) AS n_cancelled
FROM flights
GROUP BY ALL
