-- Delivery figures from cleaned orders against those from raw first submissions.
-- uses: supplier_scorecard
WITH raw_deliveries AS (
    SELECT
        supplier_id, po_id,
        try_cast(actual_delivery_date AS DATE)::VARCHAR = actual_delivery_date
            AND try_cast(promised_delivery_date AS DATE)::VARCHAR = promised_delivery_date
            AND actual_delivery_date <= promised_delivery_date AS punctual
    FROM purchase_orders SEMI JOIN po_clean USING (row_seq)
    WHERE po_status = 'Delivered'
)
SELECT
    supplier_id,
    delivered_pos AS engine_delivered_pos,
    count(po_id) AS view_delivered_pos,
    on_time_pos AS engine_on_time_pos,
    count(*) FILTER (punctual) AS view_on_time_pos,
    on_time_rate AS engine_on_time_rate,
    round((view_on_time_pos / count(*))::DECIMAL(38, 12), 4)::DOUBLE AS view_on_time_rate,
    delivered_pos = view_delivered_pos AND on_time_pos = view_on_time_pos AS reconciled
FROM supplier_scorecard LEFT JOIN raw_deliveries USING (supplier_id)
GROUP BY supplier_id, delivered_pos, on_time_pos, on_time_rate
