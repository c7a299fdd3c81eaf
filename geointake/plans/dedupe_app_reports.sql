-- One row per app report id.
SELECT DISTINCT * FROM app_reports
