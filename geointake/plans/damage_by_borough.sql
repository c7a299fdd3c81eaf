-- Valid reports and damage flags per borough digit of the BIN.
WITH valid AS (SELECT * FROM ({checked_file_lines}) WHERE verdict)
SELECT TRY_CAST(substr(bin, 1, 1) AS INTEGER) AS boro, count(*) AS total_reports,
       count(*) FILTER (WHERE no_electricity) AS power_outages,
       count(*) FILTER (WHERE basement_flooded) AS flooded_basements,
       count(*) FILTER (WHERE roof_damaged) AS roof_damage,
       count(*) FILTER (WHERE insurance) AS with_insurance
FROM valid GROUP BY 1
