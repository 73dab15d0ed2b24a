-- Safety stock and reorder point per supplier and product.
-- uses: deliveries
WITH used AS (
    SELECT * FROM deliveries
    WHERE supplier_id IS NOT NULL AND hs_code IS NOT NULL AND quantity > 0
      AND actual_delivery_date >= po_date
), span AS (
    SELECT max(po_date) - min(po_date) + 1 AS span_days FROM used
)
SELECT
    supplier_id, hs_code,
    count(*) AS order_count,
    sum(quantity) / span_days AS daily_demand,
    avg(lead_time_days) AS avg_lead_time_days,
    stddev_pop(lead_time_days) AS lead_time_stdev_days,
    1.65 * lead_time_stdev_days * sqrt(daily_demand) AS safety_stock,
    daily_demand * avg_lead_time_days + safety_stock AS reorder_point
FROM used, span
GROUP BY supplier_id, hs_code, span_days
