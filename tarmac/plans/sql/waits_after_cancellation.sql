-- Per route: minutes from a cancelled flight's scheduled departure to the next real departure, with
-- any carrier and with the same one.
WITH timed AS (
  SELECT origin, dest, op_carrier, coalesce(cancelled, 0) = 1 AS lost,
         epoch(fl_date) / 60 + 60 * floor(crs_dep_time / 100) + crs_dep_time - 100 * floor(crs_dep_time / 100)
         + CASE WHEN coalesce(cancelled, 0) = 1 THEN 0 ELSE dep_delay END AS moment
  FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL),
known AS (SELECT row_number() OVER () AS id, * FROM timed WHERE NOT isnan(moment)),
waits AS (
  SELECT c.id, c.origin, c.dest, min(f.moment) - c.moment AS wait,
         min(f.moment) FILTER (f.op_carrier = c.op_carrier) - c.moment AS wait_own
  FROM (FROM known WHERE lost) c
  LEFT JOIN (FROM known WHERE NOT lost) f ON c.origin = f.origin AND c.dest = f.dest AND f.moment > c.moment
  GROUP BY c.id, c.origin, c.dest, c.moment)
SELECT origin, dest, count(*) AS n_cancelled, count(wait) AS n_next, avg(wait) AS avg_wait,
       count(wait_own) AS n_next_own, avg(wait_own) AS avg_wait_own
FROM waits GROUP BY origin, dest
