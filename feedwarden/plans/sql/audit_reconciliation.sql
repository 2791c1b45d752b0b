-- Vendor days on which run summaries and drift log disagree.
WITH runs AS (
    SELECT vendor_id, CAST(run_at AT TIME ZONE 'UTC' AS DATE) AS day,
           count(*) AS run_count,
           bool_or(drift_detected IS TRUE) AS drift,
           bool_or(auto_healed IS TRUE) AS healed,
           bool_or(human_approval_required IS TRUE) AS escalated
    FROM (SELECT DISTINCT * FROM run_audit WHERE vendor_id IS NOT NULL AND run_at IS NOT NULL)
    GROUP BY 1, 2
),
logged AS (
    SELECT vendor_id, CAST(detected_at AT TIME ZONE 'UTC' AS DATE) AS day,
           count(*) AS event_count,
           bool_or(resolution_status = 'AUTO_HEALED') AS healed,
           bool_or(resolution_status != 'AUTO_HEALED') AS escalated
    FROM drift_events
    GROUP BY 1, 2
)
SELECT vendor_id, day,
       CASE
           WHEN runs.run_count IS NULL THEN 'no_run'
           WHEN runs.drift AND logged.event_count IS NULL THEN 'unlogged_drift'
           WHEN NOT runs.drift AND logged.event_count > 0 THEN 'unreported_drift'
           WHEN runs.healed != (logged.healed IS TRUE) THEN 'heal_flag'
           WHEN runs.escalated != (logged.escalated IS TRUE) THEN 'approval_flag'
       END AS mismatch,
       coalesce(runs.run_count, 0) AS run_count,
       coalesce(logged.event_count, 0) AS event_count
FROM runs FULL JOIN logged USING (vendor_id, day)
WHERE mismatch IS NOT NULL
