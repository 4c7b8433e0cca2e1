-- Per carrier and distance band, merged over 2009-2018 (means weighted by yearly flights), for
-- carriers with at least 50000 flights over all bands.
WITH yearly AS (
  SELECT op_carrier,
         CASE WHEN distance < 500 THEN 'short (<500 mi)'
              WHEN distance < 1500 THEN 'medium (500-1500 mi)'
              ELSE 'long (>1500 mi)' END AS distance_bucket,
         year, count(*) AS n_flights, avg(arr_delay) AS avg_arr_delay, avg(distance) AS avg_distance
  FROM flights WHERE year BETWEEN 2009 AND 2018 AND op_carrier IS NOT NULL
  GROUP BY ALL),
merged AS (
  SELECT op_carrier, distance_bucket, CAST(sum(n_flights) AS BIGINT) AS n_flights,
         sum(coalesce(avg_arr_delay, 0) * n_flights) / nullif(sum(n_flights), 0) AS avg_arr_delay,
         sum(coalesce(avg_distance, 0) * n_flights) / nullif(sum(n_flights), 0) AS avg_distance
  FROM yearly GROUP BY op_carrier, distance_bucket),
t AS (SELECT *, sum(n_flights) OVER (PARTITION BY op_carrier) AS carrier_flights FROM merged)
SELECT op_carrier, op_carrier || ' - ' || coalesce(l.name, 'other carrier') AS carrier,
       distance_bucket, n_flights, avg_arr_delay, avg_distance
FROM t LEFT JOIN (  -- carrier display names by code
    VALUES
    ('AA', 'American Airlines'), ('AS', 'Alaska Airlines'), ('B6', 'JetBlue Airways'),
    ('CO', 'Continental Airlines (until 2011)'), ('DL', 'Delta Air Lines'), ('EV', 'ExpressJet'),
    ('F9', 'Frontier Airlines'), ('FL', 'AirTran Airways'), ('G4', 'Allegiant Air'),
    ('HA', 'Hawaiian Airlines'), ('MQ', 'Envoy Air (American Eagle)'), ('NK', 'Spirit Airlines'),
    ('NW', 'Northwest Airlines (until 2010)'), ('OH', 'PSA Airlines'), ('OO', 'SkyWest Airlines'),
    ('UA', 'United Airlines'), ('US', 'US Airways (until 2015)'), ('VX', 'Virgin America (until 2018)'),
    ('WN', 'Southwest Airlines'), ('XE', 'ExpressJet (Continental)'), ('YV', 'Mesa Airlines'),
    ('YX', 'Republic Airways'), ('9E', 'Endeavor Air')) AS l(code, name) ON l.code = op_carrier
WHERE carrier_flights >= 50000
