-- The pending events that have a valid decision, with the earliest one.
SELECT event_id, vendor_id, request_id,
       IF(approved, 'APPROVED', 'REJECTED') AS resolution_status,
       r.approved_by,
       coalesce(notes, '') AS approval_notes,
       received_at AT TIME ZONE 'UTC' AS healed_at
FROM approval_requests AS r JOIN drift_events AS e USING (event_id)
WHERE e.resolution_status = 'PENDING_APPROVAL'
  AND approved IS NOT NULL
  AND regexp_full_match(r.approved_by, '[^@\s]+@[^@\s]+\.[^@\s]+')
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, request_id) = 1
