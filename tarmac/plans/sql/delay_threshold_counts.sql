-- Per year: flights delayed (arrival delay >= 15, NaN included), not delayed, and without
-- arrival data.
SELECT year, count(*) AS n_flights,
       count(*) FILTER (WHERE arr_delay >= 15) AS n_delayed,
       count(*) FILTER (WHERE arr_delay < 15) AS n_not_delayed,
       count(*) FILTER (WHERE arr_delay IS NULL) AS n_no_delay_data
FROM flights
GROUP BY year
