-- Damage flags per building number and source, compared with the building's row before.
WITH repaired AS ({repair_failed_reports}),
checked AS ({checked_file_lines}),
reports AS (
    SELECT bin, 'file-' || file_id AS source_id, time_updated, 0 AS repaired,
           no_electricity, basement_flooded, roof_damaged, insurance
    FROM checked WHERE verdict
    UNION ALL
    SELECT r.bin, 'file-' || c.file_id, c.time_updated, 1,
           c.no_electricity, c.basement_flooded, c.roof_damaged, c.insurance
    FROM repaired AS r JOIN checked AS c USING (file_id, line_no) WHERE r.verdict
    UNION ALL
    SELECT bin, 'app-' || strftime(time_updated, '%Y-%m-%d'), time_updated, 0,
           no_electricity, basement_flooded, roof_damaged, insurance
    FROM (SELECT DISTINCT ON (report_id) * FROM ({checked_app_reports})) WHERE verdict
),
history AS (
    SELECT bin, source_id, max(time_updated) AS observed_at, count(*) AS reports, sum(repaired) AS repaired,
           bool_or(no_electricity) AS no_electricity, bool_or(basement_flooded) AS basement_flooded,
           bool_or(roof_damaged) AS roof_damaged, bool_or(insurance) AS insurance
    FROM reports GROUP BY bin, source_id
)
SELECT *,
       CASE WHEN row_number() OVER w > 1 THEN
           no_electricity IS DISTINCT FROM lag(no_electricity) OVER w
           OR basement_flooded IS DISTINCT FROM lag(basement_flooded) OVER w
           OR roof_damaged IS DISTINCT FROM lag(roof_damaged) OVER w
           OR insurance IS DISTINCT FROM lag(insurance) OVER w
       END AS changed
FROM history
WINDOW w AS (PARTITION BY bin ORDER BY observed_at, source_id)
