-- BINs of valid lines that no footprint carries.
WITH valid AS (SELECT * FROM ({checked_file_lines}) WHERE verdict)
SELECT bin, count(*) AS reports FROM valid
WHERE bin NOT IN (SELECT bin FROM footprints WHERE bin IS NOT NULL)
GROUP BY bin
