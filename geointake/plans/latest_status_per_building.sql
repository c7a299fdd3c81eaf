-- Per BIN and source: the last valid line by delivery time, file and line.
WITH valid AS (SELECT * FROM ({checked_file_lines}) WHERE verdict),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY bin, source ORDER BY time_updated DESC, file_id DESC, line_no DESC) AS pos
    FROM valid
)
SELECT bin, source, time_updated, address, no_electricity, basement_flooded, roof_damaged, insurance, file_id, line_no
FROM ranked WHERE pos = 1
