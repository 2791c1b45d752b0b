-- Each vendor's versions in numeric order, with validity periods.
WITH versions AS (
    SELECT vendor_id, version,
           min(created_at) AT TIME ZONE 'UTC' AS valid_from,
           bool_or(status IS NOT DISTINCT FROM 'ACTIVE') AS was_active
    FROM vendor_contracts
    WHERE regexp_full_match(version, '[0-9]+\.[0-9]+\.[0-9]+') AND status IS DISTINCT FROM 'DRAFT'
    GROUP BY 1, 2
),
ranked AS (
    SELECT *,
           CAST(row_number() OVER in_order AS INTEGER) AS version_rank,
           lead(valid_from) OVER in_order AS valid_to
    FROM versions
    WINDOW in_order AS (
        PARTITION BY vendor_id ORDER BY CAST(string_split(version, '.') AS HUGEINT[]), version
    )
)
SELECT vendor_id, version, version_rank,
       CASE version_rank
           WHEN max(version_rank) FILTER (was_active) OVER (PARTITION BY vendor_id) THEN 'ACTIVE'
           ELSE 'DEPRECATED'
       END AS status,
       valid_from, valid_to
FROM ranked
