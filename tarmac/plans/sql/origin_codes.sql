-- Every origin airport code in the data, all years, in code order.
SELECT origin, CAST(row_number() OVER (ORDER BY origin COLLATE "binary") AS INTEGER) AS rank
FROM (SELECT DISTINCT origin FROM flights WHERE origin IS NOT NULL) o
