"""What the district jobs return, in plain SQL.

Besides the input tables, the statements read two tables: ``valid_lines``, the report lines that pass all rules
(see checked_file_lines.sql), and ``within_districts`` (doitt_id, object_id), the distinct footprints that lie
within each district, as any geometry engine can list them.
"""

# Every valid line beside each footprint row of its building and each district that holds the footprint.
PAIRS = """
SELECT w.object_id, v.file_id, v.line_no, f.doitt_id, v.bin, v.zip, CAST(v.time_updated AS DATE) AS day,
    v.no_electricity IS TRUE AS outage, v.basement_flooded IS TRUE AS flooded, v.roof_damaged IS TRUE AS roof, v.insurance IS TRUE AS insured
FROM valid_lines AS v JOIN footprints AS f ON v.bin = f.bin JOIN within_districts AS w ON f.doitt_id = w.doitt_id
"""

COUNTS = """count(*) AS total_reports, count(*) FILTER (outage) AS power_outages, count(*) FILTER (flooded) AS flooded_basements,
    count(*) FILTER (roof) AS roof_damage, count(*) FILTER (insured) AS with_insurance"""

BUILDINGS = "SELECT DISTINCT w.object_id, f.doitt_id, f.bin FROM within_districts AS w JOIN footprints AS f USING (doitt_id)"

DISTRICT_SUMMARY = f"SELECT geometry, {COUNTS} FROM ({PAIRS}) JOIN districts USING (object_id) GROUP BY geometry"

DAILY_DISTRICT_COUNTS = f"SELECT object_id, day, {COUNTS} FROM ({PAIRS}) GROUP BY object_id, day"

CUMULATIVE_DISTRICT_COUNTS = f"""
SELECT a.object_id, a.day, a.n AS day_reports, sum(b.n) AS running_reports
FROM (SELECT object_id, day, count(*) AS n FROM ({PAIRS}) GROUP BY ALL) AS a
JOIN (SELECT object_id, day, count(*) AS n FROM ({PAIRS}) GROUP BY ALL) AS b ON a.object_id = b.object_id AND b.day <= a.day
GROUP BY a.object_id, a.day, a.n
"""

INSURANCE_COVERAGE_BY_DISTRICT = f"""
SELECT object_id, count(*) AS pairs, count(*) FILTER (flooded OR roof) AS damaged, count(*) FILTER ((flooded OR roof) AND insured) AS insured,
    count(*) FILTER ((flooded OR roof) AND insured) / nullif(count(*) FILTER (flooded OR roof), 0) AS share
FROM ({PAIRS}) GROUP BY object_id
"""

DISTRICT_RANK_BY_DAMAGE = f"""
WITH counted AS (
    SELECT d.object_id, d.boro_cd // 100 AS boro, (SELECT count(*) FROM ({PAIRS}) AS p WHERE p.object_id = d.object_id) AS total_reports
    FROM districts AS d
)
SELECT *, 1 + (SELECT count(*) FROM counted AS b WHERE b.boro = a.boro AND b.total_reports > a.total_reports) AS rank FROM counted AS a
"""

ZIP_DISTRICT_CROSSWALK = f"""
WITH counted AS (SELECT zip, object_id, count(*) AS pairs FROM ({PAIRS}) GROUP BY zip, object_id)
SELECT DISTINCT ON (zip) zip, object_id, pairs, pairs / sum(pairs) OVER (PARTITION BY zip) AS share
FROM counted ORDER BY zip, pairs DESC, object_id
"""

EXPORT_REPORTS_BY_DISTRICT = f"SELECT DISTINCT object_id, file_id, line_no, doitt_id FROM ({PAIRS})"

DISTRICT_FOOTPRINT_COUNTS = f"""
SELECT d.object_id, d.boro_cd, count(DISTINCT b.doitt_id) AS footprints, count(DISTINCT b.bin) AS bins
FROM districts AS d LEFT JOIN ({BUILDINGS}) AS b USING (object_id) GROUP BY ALL
"""

DISTRICT_DAMAGE_RATE = f"""
WITH known AS (SELECT DISTINCT object_id, bin, bin IN (SELECT bin FROM valid_lines) AS hit FROM ({BUILDINGS}) WHERE bin IS NOT NULL)
SELECT d.object_id, count(k.bin) AS buildings, count(*) FILTER (k.hit) AS reported, count(*) FILTER (k.hit) / nullif(count(k.bin), 0) AS rate
FROM districts AS d LEFT JOIN known AS k USING (object_id) GROUP BY d.object_id
"""

DISTRICT_BUILDING_PROFILE = """
SELECT w.object_id, count(*) AS footprints,
    CAST(quantile_disc(construction_year, 0.5) FILTER (construction_year <> 0) AS INTEGER) AS median_year,
    avg(roof_height) AS avg_roof_height, avg(ground_elevation) AS avg_ground_elevation
FROM within_districts AS w
JOIN (SELECT DISTINCT doitt_id, construction_year, roof_height, ground_elevation FROM footprints) USING (doitt_id)
GROUP BY w.object_id
"""

APPROX_DISTINCT_BINS_BY_DISTRICT = f"SELECT object_id, count(DISTINCT bin) AS approx_bins FROM ({PAIRS}) GROUP BY object_id"
