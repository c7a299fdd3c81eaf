-- The twenty BINs with most valid reports.
WITH valid AS (SELECT * FROM ({checked_file_lines}) WHERE verdict),
per_bin AS (SELECT bin, count(*) AS reports FROM valid GROUP BY bin)
SELECT bin, reports, CAST(row_number() OVER (ORDER BY reports DESC, bin) AS INTEGER) AS position
FROM per_bin ORDER BY reports DESC, bin LIMIT 20
