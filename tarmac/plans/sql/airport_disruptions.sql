-- Unbroken runs of dates on which at least two, and a tenth, of an airport's departures were cancelled.
WITH rows_ AS (SELECT *, coalesce(cancelled, 0) = 1 AS lost FROM flights
               WHERE origin IS NOT NULL AND fl_date IS NOT NULL),
bad AS (
  SELECT origin, fl_date, count(*) AS n, count(*) FILTER (lost) AS n_lost FROM rows_
  GROUP BY origin, fl_date HAVING n_lost >= 2 AND 10 * n_lost >= n),
marked AS (
  SELECT *, CASE WHEN lag(fl_date) OVER (PARTITION BY origin ORDER BY fl_date) = fl_date - 1 THEN NULL
            ELSE fl_date END AS opens FROM bad),
starts AS (SELECT *, max(opens) OVER (PARTITION BY origin ORDER BY fl_date) AS first_date FROM marked),
causes AS (
  SELECT s.origin, s.first_date, r.cancellation_code AS code,
         row_number() OVER (PARTITION BY s.origin, s.first_date ORDER BY count(*) DESC, r.cancellation_code) AS place
  FROM starts s JOIN rows_ r ON r.origin = s.origin AND r.fl_date = s.fl_date
  WHERE r.lost AND r.cancellation_code IS NOT NULL GROUP BY s.origin, s.first_date, r.cancellation_code)
SELECT s.origin, s.first_date, max(s.fl_date) AS last_date, count(*) AS n_days, sum(s.n)::BIGINT AS n_flights,
       sum(s.n_lost)::BIGINT AS n_cancelled, any_value(c.code) AS main_cause
FROM starts s LEFT JOIN causes c ON c.origin = s.origin AND c.first_date = s.first_date AND c.place = 1
GROUP BY s.origin, s.first_date
