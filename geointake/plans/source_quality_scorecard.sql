-- Per source: files, rejected files, lines, verdict counts and the invalid share.
WITH checked AS ({checked_file_lines}),
accepted AS (SELECT DISTINCT file_id FROM checked),
lines AS (SELECT file_id, count(*) AS n FROM report_rows GROUP BY file_id),
per_source AS (
    SELECT f.source,
           count(*) AS files,
           count(*) FILTER (WHERE a.file_id IS NULL AND coalesce(l.n, 0) > 0) AS rejected_files,
           coalesce(sum(l.n), 0) AS lines
    FROM report_files AS f LEFT JOIN accepted AS a USING (file_id) LEFT JOIN lines AS l USING (file_id)
    GROUP BY f.source
),
verdicts AS (
    SELECT source,
           count(*) FILTER (WHERE verdict) AS valid,
           count(*) FILTER (WHERE NOT verdict) AS invalid,
           count(*) FILTER (WHERE verdict IS NULL) AS dropped
    FROM checked GROUP BY source
)
SELECT p.source, p.files, p.rejected_files, CAST(p.lines AS BIGINT) AS lines,
       coalesce(v.valid, 0) AS valid, coalesce(v.invalid, 0) AS invalid, coalesce(v.dropped, 0) AS dropped,
       CASE WHEN coalesce(v.valid, 0) + coalesce(v.invalid, 0) > 0
            THEN v.invalid / (v.valid + v.invalid) END AS invalid_share
FROM per_source AS p LEFT JOIN verdicts AS v USING (source)
