-- The drift log with each pending event's earliest valid decision written into it.
WITH decisions AS (
    SELECT *, IF(approved, 'APPROVED', 'REJECTED') AS status
    FROM approval_requests
    WHERE approved IS NOT NULL AND regexp_full_match(approved_by, '[^@\s]+@[^@\s]+\.[^@\s]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, request_id) = 1
)
SELECT e.event_id, vendor_id, drift_type, e.detected_at AT TIME ZONE 'UTC' AS detected_at,
       field_name, old_type, new_type, severity,
       coalesce(d.status, e.resolution_status) AS resolution_status,
       coalesce('Human decision: ' || d.status, e.agent_verdict) AS agent_verdict,
       coalesce(d.approved_by, e.approved_by) AS approved_by,
       IF(d.status IS NULL, e.approval_notes, coalesce(d.notes, '')) AS approval_notes,
       coalesce(d.received_at, e.healed_at) AT TIME ZONE 'UTC' AS healed_at
FROM drift_events AS e
LEFT JOIN decisions AS d ON d.event_id = e.event_id AND e.resolution_status = 'PENDING_APPROVAL'
