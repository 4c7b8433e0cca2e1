-- Carriers on every directed route over 2009-2018 with at least 50 flights, ranked per route by
-- risk = p_delayed + 2 p_cancelled + 0.5 max(avg_arr_delay, 0) / 30 with the true mean delay.
WITH merged AS (
  SELECT origin, dest, op_carrier, count(*) AS n_flights, count(arr_delay) AS n_with_delay_data,
         avg(arr_delay) AS avg_arr_delay,
         coalesce(sum(CAST(arr_delay >= 15 AS INTEGER)), 0) AS n_delayed,
         coalesce(sum(CASE WHEN abs(cancelled) >= 'inf' THEN 0 ELSE cancelled END), 0) AS n_cancelled
  FROM flights
  WHERE year BETWEEN 2009 AND 2018 AND origin IS NOT NULL AND dest IS NOT NULL
    AND op_carrier IS NOT NULL
  GROUP BY origin, dest, op_carrier),
scored AS (
  SELECT *, n_delayed / nullif(n_with_delay_data, 0) AS p_delayed,
         n_cancelled / nullif(n_flights, 0) AS p_cancelled
  FROM merged WHERE n_flights >= 50),
ranked AS (
  SELECT *, 1.0 * p_delayed + 2.0 * p_cancelled
            + 0.5 * (CASE WHEN avg_arr_delay < 0 THEN 0.0 ELSE avg_arr_delay END) / 30.0 AS risk_score
  FROM scored)
SELECT origin, dest, op_carrier, op_carrier || ' - ' || coalesce(l.name, 'other carrier') AS carrier,
       n_flights, CAST(p_delayed AS DOUBLE) AS p_delayed, CAST(p_cancelled AS DOUBLE) AS p_cancelled,
       avg_arr_delay, risk_score,
       CAST(row_number() OVER (PARTITION BY origin, dest ORDER BY risk_score ASC NULLS LAST, op_carrier) AS INTEGER) AS rank
FROM ranked LEFT JOIN (  -- carrier display names by code
    VALUES
    ('AA', 'American Airlines'), ('AS', 'Alaska Airlines'), ('B6', 'JetBlue Airways'),
    ('CO', 'Continental Airlines (until 2011)'), ('DL', 'Delta Air Lines'), ('EV', 'ExpressJet'),
    ('F9', 'Frontier Airlines'), ('FL', 'AirTran Airways'), ('G4', 'Allegiant Air'),
    ('HA', 'Hawaiian Airlines'), ('MQ', 'Envoy Air (American Eagle)'), ('NK', 'Spirit Airlines'),
    ('NW', 'Northwest Airlines (until 2010)'), ('OH', 'PSA Airlines'), ('OO', 'SkyWest Airlines'),
    ('UA', 'United Airlines'), ('US', 'US Airways (until 2015)'), ('VX', 'Virgin America (until 2018)'),
    ('WN', 'Southwest Airlines'), ('XE', 'ExpressJet (Continental)'), ('YV', 'Mesa Airlines'),
    ('YX', 'Republic Airways'), ('9E', 'Endeavor Air')) AS l(code, name) ON l.code = op_carrier
