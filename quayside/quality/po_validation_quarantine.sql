-- The rule that each failing column of a raw order row breaks.
WITH cells AS (
    FROM (SELECT row_seq, po_id, COLUMNS(* EXCLUDE (row_seq, po_id, entered_at))::VARCHAR
          FROM purchase_orders)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_seq, po_id))))
)
SELECT
    row_seq, po_id, column_name,
    CASE
        WHEN column_name = 'unit_cost_usd' AND cell IS NULL THEN NULL
        WHEN column_name = 'actual_delivery_date' AND coalesce(cell, '') = '' THEN NULL
        WHEN cell IS NULL THEN 'required'
        WHEN column_name LIKE '%date'
         AND (len(cell) <> 10 OR try_cast(cell AS DATE)::VARCHAR IS DISTINCT FROM cell)
            THEN 'bad_date'
        WHEN column_name = 'quantity' AND try_cast(cell AS DOUBLE) <= 0 THEN 'out_of_range'
        WHEN column_name IN ('unit_cost_usd', 'customs_clearance_days')
         AND try_cast(cell AS DOUBLE) < 0 THEN 'out_of_range'
        WHEN column_name = 'defect_flag' AND cell NOT IN ('Y', 'N') THEN 'not_allowed'
        WHEN column_name = 'po_status'
         AND cell NOT IN ('Delivered', 'In Transit', 'Open', 'Cancelled') THEN 'not_allowed'
    END AS rule
FROM cells
WHERE rule IS NOT NULL
