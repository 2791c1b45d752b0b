-- Accepted renames followed, one at a time, to their final name.
WITH RECURSIVE renames AS (
    SELECT vendor_id,
           split_part(field_name, ' → ', 1) AS old_name,
           split_part(field_name, ' → ', 2) AS new_name,
           min(detected_at) AT TIME ZONE 'UTC' AS renamed_at
    FROM drift_events
    WHERE drift_type = 'column_rename'
      AND resolution_status IN ('APPROVED', 'AUTO_HEALED')
      AND len(string_split(field_name, ' → ')) = 2
    GROUP BY 1, 2, 3
),
successors AS (
    SELECT r.vendor_id, r.old_name, r.new_name,
           first(later.new_name ORDER BY later.renamed_at, later.new_name) AS next_name
    FROM renames AS r
    JOIN renames AS later
      ON later.vendor_id = r.vendor_id
     AND later.old_name = r.new_name
     AND later.renamed_at > r.renamed_at
    GROUP BY 1, 2, 3
),
chains AS (
    SELECT *, old_name AS previous_name, new_name AS final_name, 1 AS hops FROM renames
    UNION ALL
    SELECT c.vendor_id, c.old_name, c.new_name, c.renamed_at, c.final_name, s.next_name, c.hops + 1
    FROM chains AS c
    JOIN successors AS s
      ON s.vendor_id = c.vendor_id AND s.old_name = c.previous_name AND s.new_name = c.final_name
)
SELECT vendor_id, old_name, new_name, renamed_at,
       arg_max(final_name, hops) AS final_name,
       max(hops) AS hops
FROM chains
GROUP BY 1, 2, 3, 4
