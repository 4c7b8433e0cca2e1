-- Stored yearly delay minutes by cause (NULL when nothing was reported) at the default origin
-- (JFK if present, else the smallest origin), 2009-2018.
WITH pick AS (
  SELECT coalesce(max(CASE WHEN origin = 'JFK' THEN origin END), min(origin)) AS origin
  FROM flights WHERE origin IS NOT NULL),
yearly AS (
  SELECT f.origin, year, sum(carrier_delay) AS c1, sum(weather_delay) AS c2, sum(nas_delay) AS c3,
         sum(security_delay) AS c4, sum(late_aircraft_delay) AS c5
  FROM flights f JOIN pick p ON f.origin = p.origin
  WHERE year BETWEEN 2009 AND 2018 GROUP BY f.origin, year)
SELECT origin, year, 'sum_carrier_delay' AS cause_col, 'Carrier' AS cause, c1 AS minutes FROM yearly
UNION ALL SELECT origin, year, 'sum_weather_delay', 'Weather', c2 FROM yearly
UNION ALL SELECT origin, year, 'sum_nas_delay', 'NAS (air traffic control)', c3 FROM yearly
UNION ALL SELECT origin, year, 'sum_security_delay', 'Security', c4 FROM yearly
UNION ALL SELECT origin, year, 'sum_late_aircraft_delay', 'Late aircraft', c5 FROM yearly
