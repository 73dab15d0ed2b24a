-- Deliveries at the rate of their delivery day.
-- uses: deliveries, tariff_schedule_merge
SELECT
    po_id, supplier_id, actual_delivery_date,
    rate AS baseline_rate,
    coalesce(s.base_effective_rate, rate) AS dated_rate,
    revision_id,
    (base * (1 + dated_rate))::DOUBLE AS dated_landed_spend_usd,
    (base * (dated_rate - rate))::DOUBLE AS duty_change_usd
FROM deliveries o
LEFT JOIN tariff_schedule_merge s
    ON s.country = o.country AND s.hs_code = o.hs_code
    AND actual_delivery_date >= coalesce(valid_from, DATE '-infinity')
    AND actual_delivery_date < coalesce(valid_to, DATE 'infinity')
