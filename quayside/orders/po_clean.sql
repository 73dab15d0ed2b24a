-- The first submission of each order, cleaned.
-- uses: standard_images
SELECT
    po_id, supplier_id, product_category, hs_code, po_date, quantity, unit_cost_usd, incoterm,
    freight_mode, promised_delivery_date, actual_delivery_date, customs_clearance_days,
    defect_flag, po_status, lead_time_days, on_time_flag, row_seq
FROM standard_images
WHERE row_seq IN (SELECT min(row_seq) FROM purchase_orders GROUP BY po_id)
