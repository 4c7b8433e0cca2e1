-- The change airport and carriers with the lowest summed risk, for every two airports that no
-- recommended carrier links directly.
WITH merged AS (
  SELECT origin, dest, op_carrier, CAST(sum(n_flights) AS BIGINT) AS n_flights,
         sum(n_with_delay_data) AS n_with_delay_data,
         sum(coalesce(avg_arr_delay, 0) * n_with_delay_data) / nullif(sum(n_with_delay_data), 0) AS avg_arr_delay,
         coalesce(sum(n_delayed), 0) AS n_delayed, coalesce(sum(n_cancelled), 0) AS n_cancelled
  FROM stored_route_carrier_stats
  WHERE year BETWEEN 2009 AND 2018 AND op_carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
  GROUP BY origin, dest, op_carrier HAVING sum(n_flights) >= 50),
scored AS (
  SELECT *, 1.0 * (n_delayed / nullif(n_with_delay_data, 0)) + 2.0 * (n_cancelled / nullif(n_flights, 0))
            + 0.5 * (CASE WHEN avg_arr_delay < 0 THEN 0.0 ELSE avg_arr_delay END) / 30.0 AS risk_score
  FROM merged),
legs AS (
  SELECT origin, dest, op_carrier, risk_score FROM scored WHERE risk_score IS NOT NULL AND origin <> dest
  QUALIFY row_number() OVER (PARTITION BY origin, dest ORDER BY risk_score, op_carrier) = 1),
trips AS (
  SELECT a.origin, b.dest, a.dest AS via, a.op_carrier AS first_carrier, b.op_carrier AS second_carrier,
         a.risk_score + b.risk_score AS risk_score, count(*) OVER (PARTITION BY a.origin, b.dest) AS n_vias
  FROM legs a JOIN legs b ON a.dest = b.origin AND a.origin <> b.dest)
SELECT * FROM trips ANTI JOIN legs USING (origin, dest)
QUALIFY row_number() OVER (PARTITION BY origin, dest ORDER BY risk_score, via) = 1
