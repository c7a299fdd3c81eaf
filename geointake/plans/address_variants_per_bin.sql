-- Per BIN of valid lines: reports, distinct addresses and the most common address.
WITH valid AS (SELECT * FROM ({checked_file_lines}) WHERE verdict),
per_address AS (SELECT bin, address, count(*) AS n FROM valid GROUP BY bin, address),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY bin ORDER BY n DESC, address) AS pos
    FROM per_address WHERE address IS NOT NULL
)
SELECT p.bin, sum(p.n) AS reports, count(p.address) AS distinct_addresses,
       (SELECT r.address FROM ranked AS r WHERE r.bin = p.bin AND r.pos = 1) AS top_address
FROM per_address AS p GROUP BY p.bin
