-- Each supplier's changes between neighbouring runs.
-- uses: winning_records
WITH filled AS (
    SELECT
        run_no, run_position, snapshot_tag, supplier_id, rag_status,
        coalesce(COLUMNS('score|rate|exposure'), 0)
    FROM winning_records
)
SELECT
    c.run_no, p.run_no AS prior_run_no, c.snapshot_tag, c.supplier_id,
    p.composite_risk_score::DOUBLE AS prior_risk_score,
    c.composite_risk_score::DOUBLE AS current_risk_score,
    (c.composite_risk_score - p.composite_risk_score)::DOUBLE AS risk_score_delta,
    p.rag_status AS prior_rag,
    c.rag_status AS current_rag,
    prior_rag IS DISTINCT FROM current_rag AS rag_changed,
    (c.on_time_rate - p.on_time_rate)::DOUBLE AS on_time_rate_delta,
    (c.defect_rate_pct - p.defect_rate_pct)::DOUBLE AS defect_rate_delta,
    (c.tariff_exposure_pct - p.tariff_exposure_pct)::DOUBLE AS tariff_exposure_delta
FROM filled c JOIN filled p ON p.supplier_id = c.supplier_id AND p.run_position = c.run_position - 1
