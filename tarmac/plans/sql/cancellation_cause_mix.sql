-- Share of each cancellation code among coded cancellations over 2009-2018.
WITH c AS (
  SELECT cancellation_code, count(*) AS n_cancelled
  FROM flights
  WHERE cancelled = 1 AND year BETWEEN 2009 AND 2018 AND cancellation_code IS NOT NULL
  GROUP BY cancellation_code)
SELECT cancellation_code,
       CASE cancellation_code WHEN 'A' THEN 'Carrier' WHEN 'B' THEN 'Weather'
            WHEN 'C' THEN 'NAS (air traffic control)' WHEN 'D' THEN 'Security' END AS cause,
       n_cancelled, 100.0 * n_cancelled / sum(n_cancelled) OVER () AS share_pct
FROM c
