-- Every supplier's rounded measures, score and tier.
-- uses: supplier_measures
SELECT
    supplier_id, supplier_name, country, region, primary_category, delivered_pos,
    (SELECT count(*) FROM po_clean o
     WHERE o.supplier_id = m.supplier_id AND o.po_status = 'In Transit') AS in_transit_pos,
    on_time_pos,
    round(on_time::DECIMAL(38, 12), 4)::DOUBLE AS on_time_rate,
    round(mean_days::DECIMAL(38, 10), 1)::DOUBLE AS avg_lead_time_days,
    median_days AS median_lead_time_days,
    round(deviation::DECIMAL(38, 10), 1)::DOUBLE AS lead_time_stdev_days,
    base_sum::DOUBLE AS total_base_spend,
    round(landed_sum, 2)::DOUBLE AS total_landed_spend,
    round(landed_sum - base_sum, 2)::DOUBLE AS tariff_dollars,
    round(exposure::DECIMAL(38, 12), 4)::DOUBLE AS tariff_exposure_pct,
    defect_pos,
    round(defective::DECIMAL(38, 12), 4)::DOUBLE AS defect_rate_pct,
    round(customs::DECIMAL(38, 10), 1)::DOUBLE AS avg_customs_days,
    score::DOUBLE AS composite_risk_score,
    tier AS rag_status
FROM supplier_measures m
