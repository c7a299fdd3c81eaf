-- Lines that failed ingest or were left undecided, repaired and checked again.
WITH checked AS ({checked_file_lines}),
evidence AS (
    SELECT address, zip, bin, row_number() OVER (PARTITION BY address, zip ORDER BY count(*) DESC, bin) AS pos
    FROM checked
    WHERE verdict AND NOT regexp_full_match(bin, '[1-5]000000')
    GROUP BY address, zip, bin
),
trimmed AS (
    SELECT c.*, e.bin AS proposed,
           regexp_replace(trim(c.bin, ' '), '[.]0$', '') AS b, trim(c.zip, ' ') AS z,
           coalesce(c.latitude BETWEEN -74.5 AND -72.5 AND c.longitude BETWEEN 40 AND 42, FALSE) AS swapped
    FROM checked AS c LEFT JOIN evidence AS e ON e.address = c.address AND e.zip = c.zip AND e.pos = 1
    WHERE c.verdict IS NOT TRUE
),
repaired AS (
    SELECT file_id, line_no, address, bin AS old_bin, zip AS old_zip, swapped,
           CASE WHEN regexp_full_match(b, '[0-9]{7,}') THEN b ELSE coalesce(proposed, b) END AS bin,
           CASE WHEN regexp_full_match(z, '[0-9]{5}-[0-9]{4}') THEN left(z, 5) ELSE z END AS zip,
           CASE WHEN swapped THEN longitude ELSE latitude END AS latitude,
           CASE WHEN swapped THEN latitude ELSE longitude END AS longitude
    FROM trimmed
)
SELECT file_id, line_no, bin, zip, latitude, longitude,
       list_filter([CASE WHEN bin IS DISTINCT FROM old_bin THEN 'bin' END,
                    CASE WHEN zip IS DISTINCT FROM old_zip THEN 'zip' END,
                    CASE WHEN swapped THEN 'coordinates' END], lambda x: x IS NOT NULL) AS repairs,
       latitude BETWEEN 40 AND 42 AND longitude BETWEEN -74.5 AND -72.5 AND length(address) > 0
       AND regexp_full_match(bin, '[0-9]{7,}') AND regexp_full_match(zip, '[0-9]{5}')
       AND CASE WHEN zip LIKE '100%'
                 AND (latitude < 40.6 OR latitude > 40.9 OR longitude < -74.1 OR longitude > -73.9)
                THEN FALSE ELSE TRUE END AS verdict
FROM repaired
