-- Unrounded supplier measures and the blended total.
-- uses: supplier_measures
SELECT
    false AS is_total, supplier_id, supplier_name, country, delivered_pos, on_time_pos,
    on_time AS on_time_rate, mean_days AS avg_lead_time_days, deviation AS lead_time_stdev_days,
    base_sum::DOUBLE AS total_base_spend, landed_sum::DOUBLE AS total_landed_spend,
    exposure AS tariff_exposure_pct, defective AS defect_rate_pct, customs AS avg_customs_days,
    score::DOUBLE AS composite_risk_score, tier AS rag_status
FROM supplier_measures
UNION ALL BY NAME
SELECT
    true AS is_total, 'TOTAL / BLENDED' AS supplier_name,
    coalesce(sum(m.delivered_pos), 0)::BIGINT AS delivered_pos,
    coalesce(sum(m.on_time_pos), 0)::BIGINT AS on_time_pos,
    if(sum(m.delivered_pos) > 0, sum(m.on_time_pos) / sum(m.delivered_pos), 0) AS on_time_rate,
    coalesce(sum(base_sum), 0)::DOUBLE AS total_base_spend,
    coalesce(sum(landed_sum), 0)::DOUBLE AS total_landed_spend,
    if(sum(base_sum) > 0, sum(landed_sum - base_sum) / sum(base_sum), 0) AS tariff_exposure_pct
FROM supplier_measures m
