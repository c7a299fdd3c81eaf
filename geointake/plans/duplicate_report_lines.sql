-- Groups of identical lines within a file.
SELECT file_id, CAST(min(line_no) AS INTEGER) AS first_line, count(*) AS copies
FROM report_rows
GROUP BY file_id, address, city, zip_code, no_electricity, basement_flooded, roof_damaged, insurance, bin, latitude, longitude
HAVING count(*) >= 2
