-- Valid report-footprint pairs per construction decade.
WITH valid AS (SELECT * FROM ({checked_file_lines}) WHERE verdict)
SELECT CASE WHEN f.construction_year IS NULL OR f.construction_year = 0 THEN NULL
            ELSE CAST(floor(f.construction_year / 10) * 10 AS INTEGER) END AS decade,
       count(*) AS reports,
       count(*) FILTER (WHERE v.roof_damaged) AS roof_damage,
       count(*) FILTER (WHERE v.basement_flooded) AS flooded_basements
FROM valid AS v JOIN footprints AS f ON v.bin = f.bin
GROUP BY 1
