-- Every image of an order that differs from the one before it, with its period of validity.
-- uses: standard_images
WITH timeline AS (
    SELECT
        po_id, changed_at AS valid_from, update_id,
        struct_pack(
            supplier_id, product_category, hs_code, po_date, quantity, unit_cost_usd, incoterm,
            freight_mode, promised_delivery_date, actual_delivery_date, customs_clearance_days,
            defect_flag, po_status
        ) AS content
    FROM standard_images
    QUALIFY row_number() OVER (PARTITION BY po_id, changed_at ORDER BY update_id DESC, row_seq) = 1
), changes AS (
    SELECT * FROM timeline
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY po_id ORDER BY valid_from NULLS FIRST)
)
SELECT
    po_id, (row_number() OVER in_time)::INTEGER AS version_no,
    valid_from::TIMESTAMP AS valid_from, (lead(valid_from) OVER in_time)::TIMESTAMP AS valid_to,
    update_id, unnest(content)
FROM changes c
WINDOW in_time AS (PARTITION BY po_id ORDER BY c.valid_from NULLS FIRST)
