-- The latest image of every order.
-- uses: standard_images
SELECT
    po_id, supplier_id, product_category, hs_code, po_date, quantity, unit_cost_usd, incoterm,
    freight_mode, promised_delivery_date, actual_delivery_date, customs_clearance_days,
    defect_flag, po_status, lead_time_days, on_time_flag,
    CASE WHEN update_id IS NULL THEN 'unchanged'
         WHEN count(row_seq) OVER (PARTITION BY po_id) > 0 THEN 'updated'
         ELSE 'inserted' END AS change_type,
    update_id, changed_at::TIMESTAMP AS changed_at
FROM standard_images i
QUALIFY row_number() OVER (
    PARTITION BY po_id ORDER BY i.changed_at DESC NULLS LAST, update_id DESC, row_seq
) = 1
