-- Days with more than three times, or less than a third of, the median of the 14 days before.
WITH days AS (
    SELECT vendor_id, CAST(run_at AT TIME ZONE 'UTC' AS DATE) AS day,
           CAST(sum(records_processed) AS BIGINT) AS records
    FROM (SELECT DISTINCT * FROM run_audit)
    WHERE vendor_id IS NOT NULL AND run_at IS NOT NULL AND records_processed IS NOT NULL
    GROUP BY 1, 2
),
compared AS (
    SELECT d.vendor_id, d.day, d.records,
           median(CAST(earlier.records AS DOUBLE)) AS baseline,
           CAST(count(*) AS INTEGER) AS baseline_days
    FROM days AS d
    JOIN days AS earlier
      ON earlier.vendor_id = d.vendor_id AND d.day - earlier.day BETWEEN 1 AND 14
    GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN records > 3 * baseline THEN 'spike' ELSE 'drop' END AS direction
FROM compared
WHERE baseline_days >= 5 AND baseline > 0 AND (records > 3 * baseline OR 3 * records < baseline)
