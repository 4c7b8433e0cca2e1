-- Per flight date: month and weekday (1 Sunday .. 7 Saturday) numbers and names, and flights.
SELECT fl_date, CAST(month(fl_date) AS INTEGER) AS month,
       ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month(fl_date)] AS month_name,
       CAST(dayofweek(fl_date) + 1 AS INTEGER) AS day_of_week,
       ['Sun','Mon','Tue','Wed','Thu','Fri','Sat'][dayofweek(fl_date) + 1] AS day,
       count(*) AS n_flights
FROM flights
WHERE fl_date IS NOT NULL
GROUP BY fl_date
