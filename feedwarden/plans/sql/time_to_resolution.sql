-- How long people took to settle escalated drift.
WITH durations AS (
    SELECT drift_type, upper(severity) AS severity, resolution_status,
           (epoch_us(healed_at) - epoch_us(detected_at)) / 1e6 AS seconds
    FROM drift_events
    WHERE resolution_status IN ('APPROVED', 'REJECTED') AND healed_at >= detected_at
)
SELECT drift_type, severity, resolution_status,
       count(*) AS event_count,
       avg(seconds) AS mean_seconds,
       list(seconds ORDER BY seconds)[CAST(ceil(count(*) / 2) AS BIGINT)] AS median_seconds,
       list(seconds ORDER BY seconds)[CAST(ceil(9 * count(*) / 10) AS BIGINT)] AS p90_seconds,
       max(seconds) AS max_seconds
FROM durations
GROUP BY 1, 2, 3
