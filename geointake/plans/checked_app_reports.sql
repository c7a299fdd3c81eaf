-- App reports in stored names, cleaned, with every rule and the verdict.
WITH typed AS (
    SELECT
        report_id, submitted_at, received_at,
        trim(upper(address)) AS address,
        trim(upper(city)) AS city,
        zip_code AS zip,
        no_electricity, basement_flooded, roof_damaged, insurance,
        bin, latitude, longitude,
        received_at AS time_updated
    FROM app_reports
),
ruled AS (
    SELECT
        *,
        latitude BETWEEN 40 AND 42 AS latitude_ok,
        longitude BETWEEN -74.5 AND -72.5 AS longitude_ok,
        length(address) > 0 AS address_ok,
        regexp_full_match(bin, '[0-9]{7,}') AS bin_ok,
        regexp_full_match(zip, '[0-9]{5}') AS zip_ok,
        CASE WHEN zip LIKE '100%'
              AND (latitude < 40.6 OR latitude > 40.9 OR longitude < -74.1 OR longitude > -73.9)
             THEN FALSE ELSE TRUE END AS location_ok
    FROM typed
)
SELECT *, latitude_ok AND longitude_ok AND address_ok AND bin_ok AND zip_ok AND location_ok AS verdict
FROM ruled
