-- Files whose lines equal an earlier file's lines, line by line, with the earliest such file.
WITH sizes AS (SELECT file_id, count(*) AS n FROM report_rows GROUP BY file_id),
pairs AS (
    SELECT a.file_id, b.file_id AS original_file_id
    FROM sizes AS a JOIN sizes AS b ON a.n = b.n AND a.file_id <> b.file_id
    JOIN report_files AS fa ON fa.file_id = a.file_id
    JOIN report_files AS fb ON fb.file_id = b.file_id
    WHERE (fb.delivered_at, fb.file_id) < (fa.delivered_at, fa.file_id)
),
matching AS (
    SELECT p.file_id, p.original_file_id
    FROM pairs AS p
    JOIN report_rows AS ra ON ra.file_id = p.file_id
    JOIN report_rows AS rb ON rb.file_id = p.original_file_id AND rb.line_no = ra.line_no
    GROUP BY p.file_id, p.original_file_id
    HAVING bool_and(
        ra.address IS NOT DISTINCT FROM rb.address AND ra.city IS NOT DISTINCT FROM rb.city
        AND ra.zip_code IS NOT DISTINCT FROM rb.zip_code AND ra.no_electricity IS NOT DISTINCT FROM rb.no_electricity
        AND ra.basement_flooded IS NOT DISTINCT FROM rb.basement_flooded AND ra.roof_damaged IS NOT DISTINCT FROM rb.roof_damaged
        AND ra.insurance IS NOT DISTINCT FROM rb.insurance AND ra.bin IS NOT DISTINCT FROM rb.bin
        AND ra.latitude IS NOT DISTINCT FROM rb.latitude AND ra.longitude IS NOT DISTINCT FROM rb.longitude)
       AND count(*) = (SELECT n FROM sizes WHERE sizes.file_id = p.file_id)
)
SELECT m.file_id, arg_min(m.original_file_id, (f.delivered_at, f.file_id)) AS original_file_id
FROM matching AS m JOIN report_files AS f ON f.file_id = m.original_file_id
GROUP BY m.file_id
