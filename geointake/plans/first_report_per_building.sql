-- Per BIN: first valid report time, its source (smallest on ties) and the number of sources.
WITH valid AS (SELECT * FROM ({checked_file_lines}) WHERE verdict)
SELECT bin, min(time_updated) AS first_time,
       arg_min(source, (time_updated, source)) AS first_source,
       count(DISTINCT source) AS sources
FROM valid GROUP BY bin
