-- Per ZIP with the Manhattan prefix: accepted lines and location-rule failures.
WITH checked AS ({checked_file_lines})
SELECT zip, count(*) AS reports, count(*) FILTER (WHERE location_ok = FALSE) AS mismatched
FROM checked WHERE zip LIKE '100%'
GROUP BY zip
