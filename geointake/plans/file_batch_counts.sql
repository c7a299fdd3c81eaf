-- Per delivered file: status and where its lines went.
WITH checked AS ({checked_file_lines}),
lines AS (SELECT file_id, count(*) AS lines FROM report_rows GROUP BY file_id),
routed AS (
    SELECT file_id,
           count(*) FILTER (WHERE verdict) AS valid_rows,
           count(*) FILTER (WHERE NOT verdict) AS invalid_rows,
           count(*) FILTER (WHERE verdict IS NULL) AS dropped_rows
    FROM checked GROUP BY file_id
)
SELECT f.file_id,
       CASE WHEN r.file_id IS NULL AND coalesce(l.lines, 0) > 0 THEN 'rejected' ELSE 'accepted' END AS status,
       coalesce(l.lines, 0) AS lines,
       coalesce(r.valid_rows, 0) AS valid_rows,
       coalesce(r.invalid_rows, 0) AS invalid_rows,
       coalesce(r.dropped_rows, 0) AS dropped_rows
FROM report_files AS f
LEFT JOIN lines AS l USING (file_id)
LEFT JOIN routed AS r USING (file_id)
