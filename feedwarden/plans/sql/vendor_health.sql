-- Runs, drift and rejects per vendor.
WITH totals AS (
    SELECT vendor_id,
           count(*) AS runs,
           count(*) FILTER (drift_detected) AS drift_runs,
           count(*) FILTER (auto_healed) AS healed_runs,
           count(*) FILTER (human_approval_required) AS approval_runs,
           CAST(coalesce(sum(records_processed), 0) AS BIGINT) AS records_processed,
           CAST(coalesce(sum(records_rejected), 0) AS BIGINT) AS records_rejected,
           max(run_at) AS last_run_at,
           max(run_at) FILTER (drift_detected) AS last_drift_at,
           first(schema_version ORDER BY run_at DESC, schema_version DESC)
               FILTER (schema_version IS NOT NULL) AS schema_version
    FROM (SELECT DISTINCT * FROM run_audit WHERE vendor_id IS NOT NULL AND run_at IS NOT NULL)
    GROUP BY 1
)
SELECT vendor_id, runs, drift_runs, healed_runs, approval_runs, records_processed, records_rejected,
       records_rejected / nullif(records_processed, 0) AS reject_rate,
       last_run_at AT TIME ZONE 'UTC' AS last_run_at,
       last_drift_at AT TIME ZONE 'UTC' AS last_drift_at,
       schema_version
FROM totals
