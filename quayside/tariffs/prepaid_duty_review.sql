-- Duty charged on deliveries under the trade term DDP, per supplier.
-- uses: deliveries
SELECT
    supplier_id, country,
    count(*) AS order_count,
    sum(base)::DOUBLE AS base_spend,
    sum(duty)::DOUBLE AS tariff_dollars,
    count(*) FILTER (incoterm = 'DDP') AS prepaid_orders,
    (sum(duty) FILTER (incoterm = 'DDP'))::DOUBLE AS prepaid_duty,
    if(sum(base) > 0, sum(duty) / sum(base), 0) AS tariff_exposure,
    if(sum(base) > 0, sum(if(incoterm = 'DDP', 0, duty)) / sum(base), 0) AS exposure_without_prepaid
FROM deliveries
GROUP BY supplier_id, country
HAVING prepaid_duty <> 0
