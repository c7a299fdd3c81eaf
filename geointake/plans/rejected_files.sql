-- Files holding a malformed boolean or number cell.
WITH cells AS (
    SELECT file_id, line_no,
        (CASE WHEN no_electricity IS NOT NULL AND lower(trim(no_electricity)) NOT IN ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0') THEN 1 ELSE 0 END)
      + (CASE WHEN basement_flooded IS NOT NULL AND lower(trim(basement_flooded)) NOT IN ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0') THEN 1 ELSE 0 END)
      + (CASE WHEN roof_damaged IS NOT NULL AND lower(trim(roof_damaged)) NOT IN ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0') THEN 1 ELSE 0 END)
      + (CASE WHEN insurance IS NOT NULL AND lower(trim(insurance)) NOT IN ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0') THEN 1 ELSE 0 END)
      + (CASE WHEN latitude IS NOT NULL AND latitude <> 'NaN' AND NOT regexp_full_match(latitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN 1 ELSE 0 END)
      + (CASE WHEN longitude IS NOT NULL AND longitude <> 'NaN' AND NOT regexp_full_match(longitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN 1 ELSE 0 END) AS bad
    FROM report_rows
)
SELECT c.file_id, f.file_name, CAST(min(c.line_no) AS INTEGER) AS first_bad_line, CAST(sum(c.bad) AS BIGINT) AS bad_cells
FROM cells AS c JOIN report_files AS f USING (file_id)
WHERE c.bad > 0
GROUP BY c.file_id, f.file_name
