-- BINs on at least one percent of delivered lines with a BIN.
WITH lines AS (SELECT bin FROM report_rows WHERE bin IS NOT NULL)
SELECT bin, count(*) AS approx_lines FROM lines GROUP BY bin
HAVING count(*) >= 0.01 * (SELECT count(*) FROM lines)
