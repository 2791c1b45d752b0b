-- Shares of healed and escalated drift, with subtotals.
WITH counts AS (
    SELECT CASE grouping(vendor_id, drift_type)
               WHEN 0 THEN 'vendor_type' WHEN 1 THEN 'vendor' ELSE 'total'
           END AS level,
           vendor_id, drift_type,
           count(*) AS event_count,
           count(*) FILTER (resolution_status = 'AUTO_HEALED') AS auto_healed,
           count(*) FILTER (resolution_status = 'PENDING_APPROVAL') AS pending,
           count(*) FILTER (resolution_status = 'APPROVED') AS approved,
           count(*) FILTER (resolution_status = 'REJECTED') AS rejected
    FROM drift_events
    GROUP BY ROLLUP (vendor_id, drift_type)
)
SELECT *,
       auto_healed / event_count AS auto_heal_rate,
       (pending + approved + rejected) / event_count AS escalation_rate
FROM counts
WHERE event_count > 0
