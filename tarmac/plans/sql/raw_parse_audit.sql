-- Per landing file named {yyyy}.csv: lines after the first, lines without exactly 27 commas,
-- non-empty typed fields among the first 27 that do not parse (yyyy-MM-dd dates, integers,
-- doubles; NaN is a double), and lines equal to the first line.
WITH files AS (
  SELECT path, CAST(regexp_extract(path, '(^|/)(\d{4})\.csv$', 2) AS INTEGER) AS year
  FROM raw_files WHERE regexp_matches(path, '(^|/)\d{4}\.csv$')),
lines AS (
  SELECT l.path, l.line, string_split(l.line, ',') AS t
  FROM raw_lines l JOIN files f ON l.path = f.path WHERE l.line_no > 1),
checked AS (
  SELECT path, line,
         length(line) - length(replace(line, ',', '')) AS commas,
         (CASE WHEN coalesce(t[1], '') <> '' AND NOT (regexp_full_match(t[1], '\d{4}-\d{2}-\d{2}')
                 AND try_strptime(t[1], '%Y-%m-%d') IS NOT NULL) THEN 1 ELSE 0 END)
       + (CASE WHEN coalesce(t[3], '') <> '' AND NOT (regexp_full_match(t[3], '[+-]?\d+')
                 AND try_cast(t[3] AS INTEGER) IS NOT NULL) THEN 1 ELSE 0 END)
       + list_sum([CASE WHEN coalesce(t[i], '') <> '' AND try_cast(t[i] AS DOUBLE) IS NULL
                        THEN 1 ELSE 0 END
                   FOR i IN [6,7,8,9,10,11,12,13,14,15,16,18,19,20,21,22,23,24,25,26,27]]) AS bad
  FROM lines),
per_file AS (
  SELECT path, count(*) AS n_lines, count(*) FILTER (WHERE commas <> 27) AS n_bad_width,
         CAST(sum(bad) AS BIGINT) AS n_bad_fields
  FROM checked GROUP BY path),
headers AS (
  SELECT c.path, count(*) AS n_header_lines
  FROM checked c JOIN raw_lines h ON h.path = c.path AND h.line_no = 1 AND h.line = c.line
  GROUP BY c.path)
SELECT f.path, f.year, coalesce(n_lines, 0) AS n_lines, coalesce(n_bad_width, 0) AS n_bad_width,
       coalesce(n_bad_fields, 0) AS n_bad_fields, coalesce(n_header_lines, 0) AS n_header_lines
FROM files f LEFT JOIN per_file p ON p.path = f.path LEFT JOIN headers h ON h.path = f.path
