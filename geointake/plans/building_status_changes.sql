-- Valid lines whose flags differ from the same building's previous valid line.
WITH valid AS (SELECT * FROM ({checked_file_lines}) WHERE verdict),
paired AS (
    SELECT *,
        row_number() OVER w AS pos,
        lag(no_electricity) OVER w AS p_ne, lag(basement_flooded) OVER w AS p_bf,
        lag(roof_damaged) OVER w AS p_rd, lag(insurance) OVER w AS p_in
    FROM valid
    WINDOW w AS (PARTITION BY bin ORDER BY time_updated, file_id, line_no)
),
changes AS (
    SELECT file_id, line_no, bin, time_updated,
        list_filter([
            CASE WHEN no_electricity IS DISTINCT FROM p_ne THEN 'no_electricity' END,
            CASE WHEN basement_flooded IS DISTINCT FROM p_bf THEN 'basement_flooded' END,
            CASE WHEN roof_damaged IS DISTINCT FROM p_rd THEN 'roof_damaged' END,
            CASE WHEN insurance IS DISTINCT FROM p_in THEN 'insurance' END], lambda x: x IS NOT NULL) AS changed
    FROM paired WHERE pos > 1
)
SELECT * FROM changes WHERE len(changed) > 0
