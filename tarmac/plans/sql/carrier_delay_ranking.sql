-- Carriers merged over 2009-2018 (delay means weighted by yearly arrival-data rows), worst mean
-- arrival delay first, for carriers with at least 50000 flights.
WITH yearly AS (
  SELECT op_carrier, year, count(*) AS n_flights, count(arr_delay) AS n_with_delay_data,
         avg(dep_delay) AS avg_dep_delay, avg(arr_delay) AS avg_arr_delay,
         sum(CAST(arr_delay >= 15 AS INTEGER)) AS n_delayed, sum(CASE WHEN abs(cancelled) >= 'inf' THEN 0 ELSE cancelled END) AS n_cancelled
  FROM flights WHERE year BETWEEN 2009 AND 2018 AND op_carrier IS NOT NULL
  GROUP BY op_carrier, year),
merged AS (
  SELECT op_carrier, CAST(sum(n_flights) AS BIGINT) AS n_flights,
         CAST(sum(n_with_delay_data) AS BIGINT) AS n_with_delay_data,
         sum(coalesce(avg_dep_delay, 0) * n_with_delay_data) / nullif(sum(n_with_delay_data), 0) AS avg_dep_delay,
         sum(coalesce(avg_arr_delay, 0) * n_with_delay_data) / nullif(sum(n_with_delay_data), 0) AS avg_arr_delay,
         CAST(coalesce(sum(n_delayed), 0) AS BIGINT) AS n_delayed,
         CAST(coalesce(sum(n_cancelled), 0) AS BIGINT) AS n_cancelled
  FROM yearly GROUP BY op_carrier)
SELECT op_carrier, op_carrier || ' - ' || coalesce(l.name, 'other carrier') AS carrier,
       n_flights, avg_dep_delay, avg_arr_delay,
       100.0 * n_delayed / nullif(n_with_delay_data, 0) AS pct_delayed, n_cancelled,
       CAST(row_number() OVER (ORDER BY avg_arr_delay DESC NULLS LAST, op_carrier) AS INTEGER) AS rank
FROM merged LEFT JOIN (  -- carrier display names by code
    VALUES
    ('AA', 'American Airlines'), ('AS', 'Alaska Airlines'), ('B6', 'JetBlue Airways'),
    ('CO', 'Continental Airlines (until 2011)'), ('DL', 'Delta Air Lines'), ('EV', 'ExpressJet'),
    ('F9', 'Frontier Airlines'), ('FL', 'AirTran Airways'), ('G4', 'Allegiant Air'),
    ('HA', 'Hawaiian Airlines'), ('MQ', 'Envoy Air (American Eagle)'), ('NK', 'Spirit Airlines'),
    ('NW', 'Northwest Airlines (until 2010)'), ('OH', 'PSA Airlines'), ('OO', 'SkyWest Airlines'),
    ('UA', 'United Airlines'), ('US', 'US Airways (until 2015)'), ('VX', 'Virgin America (until 2018)'),
    ('WN', 'Southwest Airlines'), ('XE', 'ExpressJet (Continental)'), ('YV', 'Mesa Airlines'),
    ('YX', 'Republic Airways'), ('9E', 'Endeavor Air')) AS l(code, name) ON l.code = op_carrier
WHERE n_flights >= 50000
