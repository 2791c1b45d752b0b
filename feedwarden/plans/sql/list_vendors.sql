-- Vendors with an active row, most recently registered first.
WITH active AS (
    SELECT * FROM vendor_contracts
    WHERE status = 'ACTIVE'
    QUALIFY row_number() OVER (
        PARTITION BY vendor_id
        ORDER BY updated_at DESC, vendor_name DESC, version DESC, contract_json DESC,
                 description DESC, owner_email DESC, contact_email DESC, created_at DESC
    ) = 1
)
SELECT vendor_id,
       row_number() OVER (ORDER BY created_at DESC NULLS LAST, vendor_id) AS position,
       vendor_name, version, owner_email,
       created_at AT TIME ZONE 'UTC' AS registered_at
FROM active
