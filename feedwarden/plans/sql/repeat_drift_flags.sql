-- How often each event's field is among its vendor's five events before it.
WITH looked_back AS (
    SELECT event_id, vendor_id, field_name,
           list(field_name) OVER (
               PARTITION BY vendor_id ORDER BY detected_at, event_id
               ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
           ) AS recent,
           lag(event_id) OVER (
               PARTITION BY vendor_id, field_name ORDER BY detected_at, event_id
           ) AS previous_event_id
    FROM drift_events
)
SELECT event_id, vendor_id, field_name,
       CAST(coalesce(len([name FOR name IN recent IF name = field_name]), 0) AS INTEGER) AS prior_hits,
       coalesce(list_contains(recent, field_name), false) AS is_repeat,
       previous_event_id
FROM looked_back
