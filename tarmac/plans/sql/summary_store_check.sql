-- Every year and saved summary: stored rows, flights and cancelled flights, and whether the summaries that
-- count them (seven and five of the eight) agree in that year.
WITH saved AS (
  SELECT year, 'carrier_delays' AS summary, n_flights AS f, n_cancelled AS c FROM stored_carrier_delays
  UNION ALL SELECT year, 'cancellations_time' AS summary, n_flights AS f, n_cancelled AS c FROM stored_cancellations_time
  UNION ALL SELECT year, 'cancellation_causes' AS summary, NULL AS f, n_cancelled AS c FROM stored_cancellation_causes
  UNION ALL SELECT year, 'airport_taxi_out' AS summary, n_flights AS f, NULL AS c FROM stored_airport_taxi_out
  UNION ALL SELECT year, 'airport_delay_causes' AS summary, n_flights AS f, NULL AS c FROM stored_airport_delay_causes
  UNION ALL SELECT year, 'distance_carriers' AS summary, n_flights AS f, NULL AS c FROM stored_distance_carriers
  UNION ALL SELECT year, 'routes' AS summary, n_flights AS f, n_cancelled AS c FROM stored_routes
  UNION ALL SELECT year, 'route_carrier_stats' AS summary, n_flights AS f, n_cancelled AS c FROM stored_route_carrier_stats),
found AS (
  SELECT year, summary, count(*) AS n_rows, CAST(sum(f) AS BIGINT) AS n_flights, CAST(sum(c) AS BIGINT) AS n_cancelled
  FROM saved GROUP BY year, summary),
grid AS (SELECT * FROM (SELECT DISTINCT year FROM saved), (SELECT DISTINCT summary FROM saved))
SELECT year, summary, coalesce(n_rows, 0) AS n_rows, n_flights, n_cancelled,
       count(n_flights) OVER y = 7 AND min(n_flights) OVER y = max(n_flights) OVER y AS flights_agree,
       count(n_cancelled) OVER y = 5 AND min(n_cancelled) OVER y = max(n_cancelled) OVER y AS cancelled_agree
FROM grid LEFT JOIN found USING (year, summary)
WINDOW y AS (PARTITION BY year)
