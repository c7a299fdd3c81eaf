-- Every delivered app row routed by its verdict.
WITH checked AS ({checked_app_reports})
SELECT
    CASE WHEN verdict THEN 'valid' ELSE 'invalid' END AS target, report_id,
    address, city, zip, no_electricity, basement_flooded, roof_damaged, insurance,
    bin, latitude, longitude, time_updated
FROM checked
WHERE verdict IS NOT NULL
