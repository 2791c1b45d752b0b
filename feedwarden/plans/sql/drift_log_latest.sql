-- The 50 newest events of high severity.
SELECT event_id,
       CAST(row_number() OVER (ORDER BY e.detected_at DESC, event_id DESC) AS INTEGER) AS position,
       vendor_id, drift_type, e.detected_at AT TIME ZONE 'UTC' AS detected_at, field_name,
       old_type, new_type, severity, resolution_status, agent_verdict
FROM drift_events AS e
WHERE severity = 'HIGH'
QUALIFY position <= 50
