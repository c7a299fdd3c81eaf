-- Rows in the valid, invalid and layer tables after ingest and layer load.
WITH checked AS ({checked_file_lines})
SELECT 'valid' AS table_name, count(*) FILTER (WHERE verdict) AS row_count FROM checked
UNION ALL SELECT 'invalid', count(*) FILTER (WHERE NOT verdict) FROM checked
UNION ALL SELECT 'footprints', count(*) FROM footprints
UNION ALL SELECT 'districts', count(*) FROM districts
