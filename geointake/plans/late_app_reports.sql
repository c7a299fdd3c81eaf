-- Per submission hour: distinct app reports, those over an hour late and the worst delay.
WITH d AS (
    SELECT DISTINCT report_id, submitted_at, (epoch_us(received_at) - epoch_us(submitted_at)) / 1e6 AS delay
    FROM app_reports
)
SELECT date_trunc('hour', submitted_at) AS hour, count(*) AS reports,
       count(*) FILTER (WHERE delay > 3600) AS late, max(delay) AS max_delay_s
FROM d GROUP BY 1
