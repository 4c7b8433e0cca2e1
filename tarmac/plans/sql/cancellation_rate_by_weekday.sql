-- Cancellation rate per weekday over 2009-2018, ranked Monday 1 to Sunday 7.
SELECT CAST(dayofweek(fl_date) + 1 AS INTEGER) AS day_of_week,
       ['Sun','Mon','Tue','Wed','Thu','Fri','Sat'][dayofweek(fl_date) + 1] AS day,
       count(*) AS n_flights,
       CAST(coalesce(sum(CASE WHEN abs(cancelled) >= 'inf' THEN 0 ELSE cancelled END), 0) AS BIGINT) AS n_cancelled,
       100.0 * coalesce(sum(CASE WHEN abs(cancelled) >= 'inf' THEN 0 ELSE cancelled END), 0) / count(*) AS pct,
       CAST(CASE WHEN dayofweek(fl_date) = 0 THEN 7 ELSE dayofweek(fl_date) END AS INTEGER) AS rank
FROM flights
WHERE year BETWEEN 2009 AND 2018 AND fl_date IS NOT NULL
GROUP BY dayofweek(fl_date)
