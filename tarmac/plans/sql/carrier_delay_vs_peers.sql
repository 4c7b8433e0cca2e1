-- Each carrier's mean arrival delay against that of other carriers on the same route in the same month.
WITH used AS (
  SELECT op_carrier, origin, dest, date_trunc('month', fl_date) AS month, arr_delay FROM flights
  WHERE op_carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL AND fl_date IS NOT NULL
    AND NOT isnan(arr_delay)),
cells AS (SELECT op_carrier, origin, dest, month, count(*) AS n, sum(arr_delay) AS total FROM used GROUP BY ALL),
peers AS (
  SELECT a.op_carrier, a.origin, a.dest, a.month, any_value(a.n) AS n, any_value(a.total) AS total,
         sum(b.total) / sum(b.n) AS peer_delay
  FROM cells a JOIN cells b ON a.origin = b.origin AND a.dest = b.dest AND a.month = b.month
    AND a.op_carrier <> b.op_carrier GROUP BY ALL),
merged AS (
  SELECT op_carrier, sum(n)::BIGINT AS n_compared, sum(total) / sum(n) AS avg_arr_delay,
         sum(n * peer_delay) / sum(n) AS avg_peer_delay FROM peers GROUP BY op_carrier)
SELECT op_carrier, (SELECT count(*) FROM used u WHERE u.op_carrier = m.op_carrier) AS n_flights, n_compared,
       avg_arr_delay, avg_peer_delay, avg_arr_delay - avg_peer_delay AS extra_delay,
       row_number() OVER (ORDER BY avg_arr_delay - avg_peer_delay DESC, op_carrier) AS rank
FROM merged m
