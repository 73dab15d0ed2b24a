-- Each change of score between complete records of neighbouring runs, split by measure.
-- uses: winning_records
WITH split AS (
    SELECT
        c.run_no, c.snapshot_tag, c.supplier_id,
        c.composite_risk_score - p.composite_risk_score AS risk_score_delta,
        30 * (p.on_time_rate - c.on_time_rate) AS on_time_points,
        25 * (c.tariff_exposure_pct - p.tariff_exposure_pct) AS tariff_exposure_points,
        25 * (c.defect_rate_pct - p.defect_rate_pct) AS defect_rate_points,
        risk_score_delta - on_time_points - tariff_exposure_points - defect_rate_points
            AS lead_time_volatility_points
    FROM winning_records c
    JOIN winning_records p ON p.supplier_id = c.supplier_id AND p.run_position = c.run_position - 1
)
SELECT
    run_no, snapshot_tag, supplier_id,
    COLUMNS('_delta|_points')::DOUBLE,
    CASE CASE WHEN s.risk_score_delta > 0 THEN greatest(s.on_time_points, s.tariff_exposure_points,
                   s.defect_rate_points, s.lead_time_volatility_points)
              WHEN s.risk_score_delta < 0 THEN least(s.on_time_points, s.tariff_exposure_points,
                   s.defect_rate_points, s.lead_time_volatility_points) END
        WHEN s.tariff_exposure_points THEN 'tariff_exposure'
        WHEN s.on_time_points THEN 'on_time'
        WHEN s.lead_time_volatility_points THEN 'lead_time_volatility'
        WHEN s.defect_rate_points THEN 'defect_rate'
    END AS main_cause
FROM split s
WHERE s.lead_time_volatility_points IS NOT NULL
