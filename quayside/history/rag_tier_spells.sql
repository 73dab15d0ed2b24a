-- Stretches of consecutive runs in one tier.
-- uses: winning_records
WITH islands AS (
    SELECT
        *,
        run_position - row_number() OVER (PARTITION BY supplier_id, rag_status ORDER BY run_no)
            AS island
    FROM winning_records
)
SELECT
    supplier_id, min(run_no) AS first_run_no, max(run_no) AS last_run_no, rag_status,
    count(*) AS runs,
    max(composite_risk_score)::DOUBLE AS peak_risk_score,
    max(run_no) = (SELECT max(run_no) FROM scorecard_history) AS is_current
FROM islands
GROUP BY supplier_id, rag_status, island
