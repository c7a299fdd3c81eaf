-- The footprint rows with the smallest doitt_id, at most ten thousand.
SELECT doitt_id, bin FROM footprints ORDER BY doitt_id LIMIT 10000
