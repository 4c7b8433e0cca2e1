-- Destinations served from the default origin (JFK if an origin, else the smallest), all years.
WITH pick AS (
  SELECT coalesce(max(CASE WHEN origin = 'JFK' THEN origin END), min(origin)) AS origin
  FROM flights WHERE origin IS NOT NULL)
SELECT dest, CAST(row_number() OVER (ORDER BY dest COLLATE "binary") AS INTEGER) AS rank
FROM (SELECT DISTINCT f.dest FROM flights f JOIN pick p ON f.origin = p.origin
      WHERE f.dest IS NOT NULL) d
