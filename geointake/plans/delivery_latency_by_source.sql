-- Per source: export-to-delivery latency statistics with nearest-rank percentiles.
WITH lat AS (
    SELECT source, (epoch_us(delivered_at) - epoch_us(exported_at)) / 1e6 AS latency FROM report_files
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source ORDER BY latency) AS rn,
           count(*) OVER (PARTITION BY source) AS n
    FROM lat
)
SELECT source, count(*) AS files, min(latency) AS min_s,
       min(latency) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50_s,
       min(latency) FILTER (WHERE rn >= ceil(0.9 * n)) AS p90_s,
       max(latency) AS max_s
FROM ranked GROUP BY source
