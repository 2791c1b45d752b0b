-- The answer to each approval request.
WITH requests AS (
    SELECT *,
           (approved IS NOT NULL
               AND regexp_full_match(approved_by, '[^@\s]+@[^@\s]+\.[^@\s]+')) IS TRUE AS is_valid
    FROM approval_requests
),
answers AS (
    SELECT request_id, r.event_id, approved,
           CASE
               WHEN NOT is_valid THEN 422
               WHEN e.event_id IS NULL THEN 404
               WHEN resolution_status != 'PENDING_APPROVAL' THEN 409
               WHEN row_number() OVER in_line > 1 THEN 409
               ELSE 200
           END AS status_code
    FROM requests AS r LEFT JOIN drift_events AS e ON e.event_id = r.event_id
    WINDOW in_line AS (PARTITION BY r.event_id, is_valid ORDER BY received_at, request_id)
)
SELECT request_id, event_id, status_code,
       CASE WHEN status_code = 200 THEN IF(approved, 'APPROVED', 'REJECTED') END AS new_status
FROM answers
