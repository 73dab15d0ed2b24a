-- The alert rules that each change meets.
-- uses: history_diffs
WITH tested AS (
    SELECT
        run_no, snapshot_tag, supplier_id,
        unnest([1, 2, 3, 4, 5]) AS rule_no,
        unnest(['RAG STATUS MIGRATION', 'RISK SCORE SURGE', 'DELIVERY DETERIORATION',
                'QUALITY WARNING', 'TARIFF EXPOSURE JUMP']) AS alert_type,
        unnest([risk_score_delta, risk_score_delta, on_time_rate_delta, defect_rate_delta,
                tariff_exposure_delta]) AS delta,
        unnest([rag_changed, risk_score_delta >= 5, on_time_rate_delta <= -0.05,
                defect_rate_delta >= 0.02, tariff_exposure_delta >= 0.05]) AS met
    FROM history_diffs
)
SELECT * EXCLUDE (met) FROM tested WHERE met
