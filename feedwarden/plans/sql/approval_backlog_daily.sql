-- Escalations opened, closed and waiting, for every day and severity.
WITH escalated AS (
    SELECT upper(severity) AS severity,
           CAST(detected_at AT TIME ZONE 'UTC' AS DATE) AS opens,
           CASE WHEN resolution_status != 'PENDING_APPROVAL'
               THEN CAST(greatest(detected_at, healed_at) AT TIME ZONE 'UTC' AS DATE)
           END AS closes
    FROM drift_events
    WHERE resolution_status IN ('PENDING_APPROVAL', 'APPROVED', 'REJECTED')
),
days AS (
    SELECT CAST(
        unnest(generate_series(min(opens), max(greatest(opens, closes)), INTERVAL 1 DAY)) AS DATE
    ) AS day
    FROM escalated
)
SELECT day, severity,
       count(*) FILTER (opens = day) AS opened,
       count(*) FILTER (closes = day) AS closed,
       count(*) FILTER (opens <= day) - count(*) FILTER (closes <= day) AS backlog
FROM (SELECT *, unnest((SELECT list(day) FROM days)) AS day FROM escalated)
GROUP BY 1, 2
