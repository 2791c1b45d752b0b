-- The distinct messages that each subscription's attribute filter takes.
WITH routed AS (
    SELECT 'high_severity' AS subscription, * FROM drift_messages WHERE attributes.severity = 'HIGH'
    UNION
    SELECT 'needs_review', * FROM drift_messages WHERE attributes.is_safe_to_auto_heal = 'false'
    UNION
    SELECT 'auto_healable', * FROM drift_messages WHERE attributes.is_safe_to_auto_heal = 'true'
)
SELECT subscription, message_id, published_at AT TIME ZONE 'UTC' AS published_at,
       attributes.vendor_id AS vendor_id,
       attributes.drift_type AS drift_type,
       attributes.severity AS severity
FROM routed
