-- Each contract owner's queue of pending events.
WITH owners AS (
    SELECT vendor_id, owner_email FROM vendor_contracts
    WHERE status = 'ACTIVE'
    QUALIFY row_number() OVER (
        PARTITION BY vendor_id
        ORDER BY updated_at DESC, vendor_name DESC, version DESC, contract_json DESC,
                 description DESC, owner_email DESC
    ) = 1
)
SELECT event_id, owner_email,
       row_number() OVER (PARTITION BY owner_email ORDER BY e.detected_at, event_id) AS queue_position,
       vendor_id, drift_type, field_name, severity,
       e.detected_at AT TIME ZONE 'UTC' AS detected_at,
       ((SELECT epoch_us(max(detected_at)) FROM drift_events) - epoch_us(e.detected_at))
           // 3600000000 AS age_hours
FROM drift_events AS e LEFT JOIN owners USING (vendor_id)
WHERE resolution_status = 'PENDING_APPROVAL'
