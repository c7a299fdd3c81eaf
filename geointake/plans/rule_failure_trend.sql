-- Per source, rule and delivery day: checked reports, failures, undecided results and the share that failed.
WITH files AS ({checked_file_lines}),
app AS (SELECT DISTINCT * FROM ({checked_app_reports})),
outcomes AS (
    SELECT source, CAST(time_updated AS DATE) AS day, 'latitude' AS rule, latitude_ok AS ok FROM files
    UNION ALL SELECT source, CAST(time_updated AS DATE), 'longitude', longitude_ok FROM files
    UNION ALL SELECT source, CAST(time_updated AS DATE), 'address', address_ok FROM files
    UNION ALL SELECT source, CAST(time_updated AS DATE), 'bin', bin_ok FROM files
    UNION ALL SELECT source, CAST(time_updated AS DATE), 'zip', zip_ok FROM files
    UNION ALL SELECT source, CAST(time_updated AS DATE), 'location', location_ok FROM files
    UNION ALL SELECT 'app', CAST(time_updated AS DATE), 'latitude', latitude_ok FROM app
    UNION ALL SELECT 'app', CAST(time_updated AS DATE), 'longitude', longitude_ok FROM app
    UNION ALL SELECT 'app', CAST(time_updated AS DATE), 'address', address_ok FROM app
    UNION ALL SELECT 'app', CAST(time_updated AS DATE), 'bin', bin_ok FROM app
    UNION ALL SELECT 'app', CAST(time_updated AS DATE), 'zip', zip_ok FROM app
    UNION ALL SELECT 'app', CAST(time_updated AS DATE), 'location', location_ok FROM app
)
SELECT source, rule, day, count(*) AS checked,
       count(*) FILTER (WHERE ok = FALSE) AS failed,
       count(*) FILTER (WHERE ok IS NULL) AS unknown,
       count(*) FILTER (WHERE ok = FALSE) / count(*) AS failed_share
FROM outcomes
GROUP BY source, rule, day
