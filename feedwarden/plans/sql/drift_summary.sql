-- Logged drift by vendor, drift type and severity.
SELECT vendor_id, drift_type, upper(severity) AS severity,
       count(*) AS event_count,
       count(DISTINCT field_name) AS field_count,
       min(detected_at) AT TIME ZONE 'UTC' AS first_detected_at,
       max(detected_at) AT TIME ZONE 'UTC' AS last_detected_at
FROM drift_events
GROUP BY 1, 2, 3
