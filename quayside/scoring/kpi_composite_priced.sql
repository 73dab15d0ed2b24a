-- The score on deliveries with a known price and rate, without zero defaults.
-- uses: deliveries
WITH measured AS (
    SELECT
        supplier_id,
        100 * avg(on_time_flag) AS punctual,
        avg(actual_delivery_date - po_date) AS mean_days,
        stddev_pop(actual_delivery_date - po_date) AS deviation,
        sum(base) AS base_sum,
        sum(landed) AS landed_sum,
        100 * sum(duty) / nullif(sum(base), 0) AS exposure,
        100 * count(*) FILTER (defect_flag = 'Y') / count(*) AS defective,
        0.3 * (100 - punctual) + if(deviation > 20, 20, deviation) + (exposure + defective) / 4
            AS points
    FROM deliveries
    WHERE unit_cost_usd IS NOT NULL AND listed_rate IS NOT NULL
    GROUP BY supplier_id
)
SELECT
    supplier_id, supplier_name, country,
    round(punctual::DECIMAL(38, 10), 1)::DOUBLE AS on_time_pct,
    round(mean_days::DECIMAL(38, 10), 1)::DOUBLE AS avg_lead_time_days,
    round(deviation::DECIMAL(38, 10), 1)::DOUBLE AS lead_time_stdev_days,
    base_sum::DOUBLE AS base_spend,
    round(landed_sum, 2)::DOUBLE AS landed_spend,
    round(exposure::DECIMAL(38, 10), 1)::DOUBLE AS tariff_exposure_pct,
    round(defective::DECIMAL(38, 10), 1)::DOUBLE AS defect_rate_pct,
    round(points::DECIMAL(38, 10), 1)::DOUBLE AS composite_risk_score,
    CASE WHEN composite_risk_score < 15 THEN 'Green' WHEN composite_risk_score < 30 THEN 'Yellow'
         WHEN composite_risk_score >= 30 THEN 'Red' END AS rag_status
FROM measured JOIN supplier_master USING (supplier_id)
