-- Routed lines of accepted files: verdict TRUE to valid, FALSE to invalid, NULL to neither.
WITH checked AS ({checked_file_lines})
SELECT
    CASE WHEN verdict THEN 'valid' ELSE 'invalid' END AS target,
    address, city, zip, no_electricity, basement_flooded, roof_damaged, insurance,
    bin, latitude, longitude, time_updated
FROM checked
WHERE verdict IS NOT NULL
