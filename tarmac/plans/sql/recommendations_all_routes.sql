-- For every directed route with a qualifying carrier: its rank-1 carrier by risk (2009-2018, at
-- least 50 flights) with the one-line summary.
SELECT origin, dest, op_carrier, carrier, n_flights, p_delayed, p_cancelled, avg_arr_delay, risk_score,
       'Recommendation for ' || origin || ' -> ' || dest || ' (2009-2018): ' || carrier || ' - ' ||
       coalesce(format('{:.1f}', 100.0 * p_delayed), 'nan') || '% of flights delayed, ' ||
       coalesce(format('{:.2f}', 100.0 * p_cancelled), 'nan') || '% cancelled, avg delay ' ||
       coalesce(format('{:.1f}', avg_arr_delay), 'nan') || ' min (' || n_flights || ' flights in sample)' AS text
FROM (
WITH yearly AS (
  SELECT f.origin, f.dest, op_carrier, year, count(*) AS n_flights, count(arr_delay) AS n_with_delay_data,
         avg(arr_delay) AS avg_arr_delay, sum(CAST(arr_delay >= 15 AS INTEGER)) AS n_delayed,
         sum(CASE WHEN abs(cancelled) >= 'inf' THEN 0 ELSE cancelled END) AS n_cancelled
  FROM flights f
  WHERE year BETWEEN 2009 AND 2018 AND op_carrier IS NOT NULL AND f.origin IS NOT NULL AND f.dest IS NOT NULL
  GROUP BY f.origin, f.dest, op_carrier, year),
merged AS (
  SELECT origin, dest, op_carrier, CAST(sum(n_flights) AS BIGINT) AS n_flights,
         sum(n_with_delay_data) AS n_with_delay_data,
         sum(coalesce(avg_arr_delay, 0) * n_with_delay_data) / nullif(sum(n_with_delay_data), 0) AS avg_arr_delay,
         coalesce(sum(n_delayed), 0) AS n_delayed, coalesce(sum(n_cancelled), 0) AS n_cancelled
  FROM yearly GROUP BY origin, dest, op_carrier),
scored AS (
  SELECT *, n_delayed / nullif(n_with_delay_data, 0) AS p_delayed,
         n_cancelled / nullif(n_flights, 0) AS p_cancelled
  FROM merged WHERE n_flights >= 50),
ranked AS (
  SELECT *, 1.0 * p_delayed + 2.0 * p_cancelled
            + 0.5 * (CASE WHEN avg_arr_delay < 0 THEN 0.0 ELSE avg_arr_delay END) / 30.0 AS risk_score
  FROM scored)
SELECT origin, dest, op_carrier, op_carrier || ' - ' || coalesce(l.name, 'other carrier') AS carrier, n_flights,
       CAST(p_delayed AS DOUBLE) AS p_delayed, CAST(p_cancelled AS DOUBLE) AS p_cancelled,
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
) r
WHERE rank = 1
