-- Valid reports per flag combination, '*' marking a subtotal over a flag.
WITH valid AS (SELECT * FROM ({checked_file_lines}) WHERE verdict)
SELECT
    CASE WHEN grouping(no_electricity) = 1 THEN '*' ELSE coalesce(lower(CAST(no_electricity AS VARCHAR)), 'null') END AS no_electricity,
    CASE WHEN grouping(basement_flooded) = 1 THEN '*' ELSE coalesce(lower(CAST(basement_flooded AS VARCHAR)), 'null') END AS basement_flooded,
    CASE WHEN grouping(roof_damaged) = 1 THEN '*' ELSE coalesce(lower(CAST(roof_damaged AS VARCHAR)), 'null') END AS roof_damaged,
    CASE WHEN grouping(insurance) = 1 THEN '*' ELSE coalesce(lower(CAST(insurance AS VARCHAR)), 'null') END AS insurance,
    count(*) AS reports
FROM valid
GROUP BY CUBE (no_electricity, basement_flooded, roof_damaged, insurance)
