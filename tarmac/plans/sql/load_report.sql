-- Per year with a committed data file (year=Y/part-*, directly in the year folder): fact rows,
-- committed files and their bytes; plus a total row with year NULL.
WITH files AS (
  SELECT CAST(regexp_extract(path, '(^|/)year=(\d+)/part-[^/]*$', 2) AS INTEGER) AS year, size_bytes
  FROM fact_files WHERE regexp_matches(path, '(^|/)year=\d+/part-[^/]*$')
    AND NOT regexp_matches(path, '(^|/)(_temporary|\.spark-staging[^/]*)/') AND NOT path LIKE '%.crc'),
per_year AS (
  SELECT f.year, coalesce(r.n_rows, 0) AS n_rows, f.n_files, f.n_bytes
  FROM (SELECT year, count(*) AS n_files, sum(size_bytes) AS n_bytes FROM files GROUP BY year) f
  LEFT JOIN (SELECT year, count(*) AS n_rows FROM flights GROUP BY year) r ON r.year = f.year)
SELECT year, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_files AS BIGINT) AS n_files,
       CAST(n_bytes AS BIGINT) AS n_bytes FROM per_year
UNION ALL
SELECT NULL, CAST(coalesce(sum(n_rows), 0) AS BIGINT), CAST(coalesce(sum(n_files), 0) AS BIGINT),
       CAST(coalesce(sum(n_bytes), 0) AS BIGINT) FROM per_year
