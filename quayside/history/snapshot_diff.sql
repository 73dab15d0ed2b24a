-- Today's scorecard against the last stored run.
-- uses: supplier_scorecard, winning_records
SELECT
    supplier_id, c.supplier_name,
    coalesce(p.composite_risk_score, 0)::DOUBLE AS prior_risk_score,
    c.composite_risk_score AS current_risk_score,
    round(current_risk_score - prior_risk_score, 1) AS risk_score_delta,
    p.rag_status AS prior_rag,
    c.rag_status AS current_rag,
    prior_rag IS DISTINCT FROM current_rag AS rag_changed,
    round(c.on_time_rate - coalesce(p.on_time_rate, 0), 4) AS on_time_rate_delta,
    round(c.defect_rate_pct - coalesce(p.defect_rate_pct, 0), 4) AS defect_rate_delta
FROM supplier_scorecard c JOIN winning_records p USING (supplier_id)
WHERE p.run_no = (SELECT max(run_no) FROM scorecard_history)
