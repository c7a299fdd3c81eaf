-- Accepted lines with an undecided verdict and the names of the undecided rules.
WITH checked AS ({checked_file_lines})
SELECT file_id, line_no,
       list_filter([
           CASE WHEN latitude_ok IS NULL THEN 'latitude' END,
           CASE WHEN longitude_ok IS NULL THEN 'longitude' END,
           CASE WHEN address_ok IS NULL THEN 'address' END,
           CASE WHEN bin_ok IS NULL THEN 'bin' END,
           CASE WHEN zip_ok IS NULL THEN 'zip' END,
           CASE WHEN location_ok IS NULL THEN 'location' END], lambda x: x IS NOT NULL) AS null_rules
FROM checked
WHERE verdict IS NULL
