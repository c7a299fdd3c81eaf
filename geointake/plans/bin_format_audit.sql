-- BIN spelling categories per source over all delivered lines.
WITH lines AS (
    SELECT f.source, r.bin,
        CASE WHEN r.bin IS NULL THEN 'missing'
             WHEN regexp_full_match(r.bin, '[1-5]000000') THEN 'placeholder'
             WHEN regexp_full_match(r.bin, '[0-9]{7,}') THEN 'well_formed'
             WHEN regexp_full_match(r.bin, '[0-9]+[.]0') THEN 'decimal'
             WHEN regexp_full_match(r.bin, '\s+[0-9]+\s+') THEN 'padded'
             WHEN regexp_full_match(r.bin, '[0-9]{1,6}') THEN 'short'
             ELSE 'other' END AS category
    FROM report_rows AS r JOIN report_files AS f USING (file_id)
)
SELECT source, category, count(*) AS lines, count(DISTINCT bin) AS distinct_bins
FROM lines GROUP BY source, category
