-- Each vendor's ten newest events.
SELECT event_id,
       CAST(row_number() OVER newest_first AS INTEGER) AS position,
       vendor_id, drift_type, e.detected_at AT TIME ZONE 'UTC' AS detected_at, field_name,
       old_type, new_type, severity, resolution_status, agent_verdict
FROM drift_events AS e
WINDOW newest_first AS (PARTITION BY vendor_id ORDER BY e.detected_at DESC, event_id DESC)
QUALIFY position <= 10
