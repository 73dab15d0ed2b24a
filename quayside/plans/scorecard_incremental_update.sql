-- The scorecard computed afresh after all updates, with who was touched and the earlier score.
-- uses: po_status_upsert, supplier_scorecard
WITH touched AS (
    SELECT supplier_id FROM po_clean SEMI JOIN po_updates USING (po_id)
    UNION SELECT supplier_id FROM po_status_upsert WHERE update_id IS NOT NULL
), measured AS (
    SELECT
        s.supplier_id,
        count(po_id) AS delivered,
        coalesce(avg(on_time_flag), 0) AS on_time,
        coalesce(median(lead_time_days), 0) AS median_days,
        coalesce(stddev_pop(lead_time_days), 0) AS deviation,
        avg(if(defect_flag = 'Y', 1, 0)) AS defective,
        sum(unit_cost_usd::DECIMAL(24, 2) * quantity) AS base_sum,
        sum(unit_cost_usd::DECIMAL(24, 2) * quantity * coalesce(base_effective_rate, 0))
            AS duty_sum,
        if(base_sum > 0, duty_sum / base_sum, 0) AS exposure,
        round((30 * (1 - on_time) + least(deviation, 20) + 25 * (exposure + defective))
              ::DECIMAL(38, 10), 1) AS score
    FROM supplier_master s
    LEFT JOIN po_status_upsert o ON o.supplier_id = s.supplier_id AND po_status = 'Delivered'
    LEFT JOIN rate_rows r ON r.country = s.country AND r.hs_code = o.hs_code
    GROUP BY s.supplier_id
)
SELECT
    supplier_id,
    (supplier_id IN (FROM touched)) IS TRUE AS rescored,
    delivered AS delivered_pos,
    (SELECT count(*) FROM po_status_upsert o
     WHERE o.supplier_id = m.supplier_id AND po_status = 'In Transit') AS in_transit_pos,
    round(on_time::DECIMAL(38, 12), 4)::DOUBLE AS on_time_rate,
    median_days AS median_lead_time_days,
    round(deviation::DECIMAL(38, 10), 1)::DOUBLE AS lead_time_stdev_days,
    round(coalesce(base_sum + duty_sum, 0), 2)::DOUBLE AS total_landed_spend,
    round(exposure::DECIMAL(38, 12), 4)::DOUBLE AS tariff_exposure_pct,
    round(defective::DECIMAL(38, 12), 4)::DOUBLE AS defect_rate_pct,
    score::DOUBLE AS composite_risk_score,
    CASE WHEN score >= 30 THEN 'Red' WHEN score >= 15 THEN 'Yellow' ELSE 'Green' END AS rag_status,
    earlier.composite_risk_score AS prior_risk_score,
    earlier.rag_status AS prior_rag
FROM measured m JOIN supplier_scorecard earlier USING (supplier_id)
