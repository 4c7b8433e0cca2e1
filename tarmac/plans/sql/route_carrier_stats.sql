-- Per directed route, carrier and year: flights and punctuality counts.
SELECT origin, dest, op_carrier, year, count(*) AS n_flights, count(arr_delay) AS n_with_delay_data,
       avg(arr_delay) AS avg_arr_delay,
       CAST(sum(CAST(arr_delay >= 15 AS INTEGER)) AS BIGINT) AS n_delayed,
       CAST(sum(CASE WHEN abs(cancelled) >= 'inf' THEN 0 ELSE cancelled END) AS BIGINT) AS n_cancelled
FROM flights
GROUP BY origin, dest, op_carrier, year
