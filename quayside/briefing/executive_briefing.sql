-- The formatted cells of the briefing's supplier table.
-- uses: supplier_scorecard
SELECT
    row_number() OVER (ORDER BY composite_risk_score, supplier_id) AS line_no,
    supplier_id,
    concat('**', supplier_name, '**') AS supplier_cell,
    concat(country, ' (', region, ')') AS origin,
    concat(round(100 * on_time_rate::DECIMAL(24, 4), 1), '%') AS on_time,
    concat(avg_lead_time_days::DECIMAL(18, 1), 'd (±', lead_time_stdev_days::DECIMAL(18, 1), ')')
        AS lead_time,
    concat('$', round(total_landed_spend::DECIMAL(24, 2) * 0.000001, 2), 'M') AS landed_spend,
    concat(round(100 * tariff_exposure_pct::DECIMAL(24, 4), 1), '%') AS tariff_exposure,
    concat(round(100 * defect_rate_pct::DECIMAL(24, 4), 1), '%') AS defects,
    concat('**', composite_risk_score::DECIMAL(18, 1), '**') AS risk_score,
    MAP {'Green': '🟢 ', 'Yellow': '🟡 ', 'Red': '🔴 '}[rag_status] || rag_status AS badge
FROM supplier_scorecard
