-- Quoted against landed cost by supplier name, where price and rate are known.
-- uses: deliveries
SELECT
    supplier_name,
    round(avg(unit_cost_usd)::DECIMAL(38, 9), 2)::DOUBLE AS avg_quoted_unit_cost,
    round(avg(100 * rate)::DECIMAL(38, 10), 1)::DOUBLE AS avg_tariff_rate_pct,
    round(avg(landed_unit)::DECIMAL(38, 9), 2)::DOUBLE AS avg_landed_cost_per_unit,
    sum(base)::DOUBLE AS total_base_spend,
    round(sum(landed), 2)::DOUBLE AS total_landed_spend,
    round(sum(duty), 2)::DOUBLE AS total_tariff_dollars
FROM deliveries JOIN supplier_master USING (supplier_id)
WHERE unit_cost_usd IS NOT NULL AND listed_rate IS NOT NULL
GROUP BY ALL
