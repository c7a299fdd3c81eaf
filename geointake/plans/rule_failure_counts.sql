-- Per source and rule: checked reports, failures and undecided results.
WITH files AS ({checked_file_lines}),
app AS (SELECT DISTINCT * FROM ({checked_app_reports})),
outcomes AS (
    SELECT source, 'latitude' AS rule, latitude_ok AS ok FROM files
    UNION ALL SELECT source, 'longitude', longitude_ok FROM files
    UNION ALL SELECT source, 'address', address_ok FROM files
    UNION ALL SELECT source, 'bin', bin_ok FROM files
    UNION ALL SELECT source, 'zip', zip_ok FROM files
    UNION ALL SELECT source, 'location', location_ok FROM files
    UNION ALL SELECT 'app', 'latitude', latitude_ok FROM app
    UNION ALL SELECT 'app', 'longitude', longitude_ok FROM app
    UNION ALL SELECT 'app', 'address', address_ok FROM app
    UNION ALL SELECT 'app', 'bin', bin_ok FROM app
    UNION ALL SELECT 'app', 'zip', zip_ok FROM app
    UNION ALL SELECT 'app', 'location', location_ok FROM app
)
SELECT source, rule, count(*) AS checked,
       count(*) FILTER (WHERE ok = FALSE) AS failed,
       count(*) FILTER (WHERE ok IS NULL) AS unknown
FROM outcomes
GROUP BY source, rule
