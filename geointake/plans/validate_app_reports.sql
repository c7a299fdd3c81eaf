-- Each distinct app report with every rule result and the verdict.
WITH checked AS ({checked_app_reports})
SELECT DISTINCT report_id, latitude_ok, longitude_ok, address_ok, bin_ok, zip_ok, location_ok, verdict
FROM checked
