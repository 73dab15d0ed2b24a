-- Open and in-transit orders by days overdue on 2026-06-30.
-- uses: priced_orders
SELECT
    supplier_id, po_status,
    CASE WHEN overdue > 90 THEN 'over_90' WHEN overdue > 30 THEN '31-90'
         WHEN overdue > 7 THEN '8-30'
         WHEN overdue > 0 THEN '1-7' WHEN overdue <= 0 THEN 'not_due' ELSE 'no_promise'
    END AS age_bucket,
    count(*) AS order_count,
    count(*) - count(landed) AS unpriced_orders,
    coalesce(sum(landed), 0)::DOUBLE AS landed_value,
    coalesce(sum(duty), 0)::DOUBLE AS tariff_dollars,
    max(overdue)::INTEGER AS max_days_overdue
FROM (SELECT *, DATE '2026-06-30' - promised_delivery_date AS overdue FROM priced_orders)
WHERE po_status IN ('Open', 'In Transit')
GROUP BY ALL
