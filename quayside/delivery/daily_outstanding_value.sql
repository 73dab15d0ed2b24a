-- The orders outstanding per origin on each day from 2024-07-01 to 2026-06-30.
-- uses: priced_orders
WITH calendar AS (
    SELECT country, DATE '2024-07-01' + step::INTEGER AS as_of_date
    FROM (SELECT DISTINCT country FROM priced_orders), range(730) AS t (step)
), waits AS (
    SELECT *, if(po_status = 'Delivered', actual_delivery_date, DATE 'infinity') AS received
    FROM priced_orders
    WHERE po_status IN ('Delivered', 'Open', 'In Transit')
)
SELECT
    c.country, as_of_date,
    count(po_id) AS outstanding_orders,
    coalesce(sum(base), 0)::DOUBLE AS base_value,
    coalesce(sum(duty), 0)::DOUBLE AS tariff_dollars
FROM calendar c
LEFT JOIN waits w
    ON w.country IS NOT DISTINCT FROM c.country AND po_date <= as_of_date AND as_of_date < received
GROUP BY ALL
