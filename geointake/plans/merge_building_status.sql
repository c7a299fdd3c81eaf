-- Per BIN: first and last valid report times, count and the state of its last valid line.
WITH valid AS (SELECT * FROM ({checked_file_lines}) WHERE verdict),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY bin ORDER BY time_updated DESC, file_id DESC, line_no DESC) AS pos,
           min(time_updated) OVER (PARTITION BY bin) AS first_seen,
           max(time_updated) OVER (PARTITION BY bin) AS last_seen,
           count(*) OVER (PARTITION BY bin) AS reports
    FROM valid
)
SELECT bin, first_seen, last_seen, reports, address, no_electricity, basement_flooded, roof_damaged, insurance
FROM ranked WHERE pos = 1
