-- The same drift at three or more vendors on one day.
SELECT CAST(detected_at AT TIME ZONE 'UTC' AS DATE) AS day, drift_type, field_name,
       count(DISTINCT vendor_id) AS vendor_count,
       count(*) AS event_count,
       first(vendor_id ORDER BY detected_at, vendor_id) AS first_vendor_id,
       min(detected_at) AT TIME ZONE 'UTC' AS first_detected_at,
       max(detected_at) AT TIME ZONE 'UTC' AS last_detected_at
FROM drift_events
GROUP BY 1, 2, 3
HAVING vendor_count >= 3
