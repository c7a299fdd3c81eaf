-- Basement flooding per 10-foot ground-elevation band of the reported building.
WITH valid AS (SELECT * FROM ({checked_file_lines}) WHERE verdict AND basement_flooded IS NOT NULL)
SELECT CAST(floor(f.ground_elevation / 10) * 10 AS INTEGER) AS band, count(*) AS reports,
       count(*) FILTER (WHERE v.basement_flooded) AS flooded,
       count(*) FILTER (WHERE v.basement_flooded) / count(*) AS share
FROM valid AS v JOIN footprints AS f ON v.bin = f.bin
WHERE f.ground_elevation IS NOT NULL
GROUP BY 1
