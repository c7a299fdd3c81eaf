-- Lines of accepted delivered files: typed, cleaned, stamped, every rule and the verdict.
WITH bad_files AS (
    SELECT DISTINCT file_id
    FROM report_rows
    WHERE (no_electricity IS NOT NULL AND lower(trim(no_electricity)) NOT IN ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0'))
       OR (basement_flooded IS NOT NULL AND lower(trim(basement_flooded)) NOT IN ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0'))
       OR (roof_damaged IS NOT NULL AND lower(trim(roof_damaged)) NOT IN ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0'))
       OR (insurance IS NOT NULL AND lower(trim(insurance)) NOT IN ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0'))
       OR (latitude IS NOT NULL AND latitude <> 'NaN' AND NOT regexp_full_match(latitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
       OR (longitude IS NOT NULL AND longitude <> 'NaN' AND NOT regexp_full_match(longitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
),
typed AS (
    SELECT
        r.file_id, r.line_no, f.source,
        trim(upper(r.address)) AS address,
        trim(upper(r.city)) AS city,
        r.zip_code AS zip,
        CASE WHEN lower(trim(r.no_electricity)) IN ('true', 't', 'yes', 'y', '1') THEN TRUE
             WHEN lower(trim(r.no_electricity)) IN ('false', 'f', 'no', 'n', '0') THEN FALSE END AS no_electricity,
        CASE WHEN lower(trim(r.basement_flooded)) IN ('true', 't', 'yes', 'y', '1') THEN TRUE
             WHEN lower(trim(r.basement_flooded)) IN ('false', 'f', 'no', 'n', '0') THEN FALSE END AS basement_flooded,
        CASE WHEN lower(trim(r.roof_damaged)) IN ('true', 't', 'yes', 'y', '1') THEN TRUE
             WHEN lower(trim(r.roof_damaged)) IN ('false', 'f', 'no', 'n', '0') THEN FALSE END AS roof_damaged,
        CASE WHEN lower(trim(r.insurance)) IN ('true', 't', 'yes', 'y', '1') THEN TRUE
             WHEN lower(trim(r.insurance)) IN ('false', 'f', 'no', 'n', '0') THEN FALSE END AS insurance,
        r.bin,
        TRY_CAST(r.latitude AS DOUBLE) AS latitude,
        TRY_CAST(r.longitude AS DOUBLE) AS longitude,
        f.delivered_at AS time_updated
    FROM report_rows AS r
    JOIN report_files AS f USING (file_id)
    WHERE r.file_id NOT IN (SELECT file_id FROM bad_files)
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
