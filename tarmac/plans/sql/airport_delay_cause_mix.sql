-- Delay minutes by cause over 2009-2018 at the default origin (JFK if present, else the smallest
-- origin), with each cause's share of the airport's total.
WITH pick AS (
  SELECT coalesce(max(CASE WHEN origin = 'JFK' THEN origin END), min(origin)) AS origin
  FROM flights WHERE origin IS NOT NULL),
yearly AS (
  SELECT f.origin, year, sum(carrier_delay) AS c1, sum(weather_delay) AS c2, sum(nas_delay) AS c3,
         sum(security_delay) AS c4, sum(late_aircraft_delay) AS c5
  FROM flights f JOIN pick p ON f.origin = p.origin
  WHERE year BETWEEN 2009 AND 2018 GROUP BY f.origin, year),
merged AS (
  SELECT origin, coalesce(sum(c1), 0) AS c1, coalesce(sum(c2), 0) AS c2, coalesce(sum(c3), 0) AS c3,
         coalesce(sum(c4), 0) AS c4, coalesce(sum(c5), 0) AS c5
  FROM yearly GROUP BY origin),
long AS (
  SELECT origin, 'sum_carrier_delay' AS cause_col, 'Carrier' AS cause, c1 AS minutes FROM merged
  UNION ALL SELECT origin, 'sum_weather_delay', 'Weather', c2 FROM merged
  UNION ALL SELECT origin, 'sum_nas_delay', 'NAS (air traffic control)', c3 FROM merged
  UNION ALL SELECT origin, 'sum_security_delay', 'Security', c4 FROM merged
  UNION ALL SELECT origin, 'sum_late_aircraft_delay', 'Late aircraft', c5 FROM merged)
SELECT origin, cause_col, cause, CAST(minutes AS DOUBLE) AS minutes,
       100.0 * minutes / nullif(sum(minutes) OVER (PARTITION BY origin), 0) AS share_pct
FROM long
