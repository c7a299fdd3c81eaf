-- Files delivered more than a day after export.
SELECT file_id, source, (epoch_us(delivered_at) - epoch_us(exported_at)) / 3.6e9 AS late_hours
FROM report_files
WHERE (epoch_us(delivered_at) - epoch_us(exported_at)) / 3.6e9 > 24
