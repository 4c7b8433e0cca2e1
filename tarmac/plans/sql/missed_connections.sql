-- Same-day connections of one carrier with 45 to 180 minutes between the scheduled times, and those
-- whose first flight arrives after the second has left.
WITH timed AS (
  SELECT *, 60 * floor(crs_dep_time / 100) + crs_dep_time - 100 * floor(crs_dep_time / 100) AS leaves,
         60 * floor(crs_arr_time / 100) + crs_arr_time - 100 * floor(crs_arr_time / 100) AS lands
  FROM flights WHERE coalesce(cancelled, 0) <> 1 AND NOT isnan(crs_dep_time)),
pairs AS (
  SELECT a.dest AS airport, a.op_carrier, b.leaves - a.lands + b.dep_delay - a.arr_delay AS left_over
  FROM timed a JOIN timed b ON a.op_carrier = b.op_carrier AND a.fl_date = b.fl_date AND a.dest = b.origin
  WHERE b.dest <> a.origin AND a.crs_arr_time >= a.crs_dep_time AND b.leaves - a.lands BETWEEN 45 AND 180
    AND NOT isnan(a.arr_delay) AND NOT isnan(b.dep_delay))
SELECT airport, op_carrier, count(*) AS n_connections, count(*) FILTER (left_over < 0) AS n_missed,
       100.0::DOUBLE * count(*) FILTER (left_over < 0) / count(*) AS pct_missed
FROM pairs GROUP BY airport, op_carrier
