-- A proposed BIN for lines whose BIN fails, from valid lines at the same address and ZIP.
WITH checked AS ({checked_file_lines}),
evidence AS (
    SELECT address, zip, bin, count(*) AS n FROM checked
    WHERE verdict AND NOT regexp_full_match(bin, '[1-5]000000')
    GROUP BY address, zip, bin
),
best AS (
    SELECT address, zip, bin, n,
           row_number() OVER (PARTITION BY address, zip ORDER BY n DESC, bin) AS pos
    FROM evidence
)
SELECT c.file_id, c.line_no, b.bin AS proposed_bin, b.n AS support
FROM checked AS c JOIN best AS b ON b.address = c.address AND b.zip = c.zip AND b.pos = 1
WHERE (c.bin_ok IS NULL OR NOT c.bin_ok) AND c.address IS NOT NULL AND c.zip IS NOT NULL
