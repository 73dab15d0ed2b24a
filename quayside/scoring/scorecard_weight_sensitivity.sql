-- Scores, tiers and ranks under five profiles.
-- uses: supplier_measures
WITH profiles (profile, late, volatility, tariff, defect, cap, yellow, red) AS (
    VALUES ('default', 30, 20, 25, 25, 20, 15, 30), ('delivery', 50, 30, 10, 10, 20, 15, 30),
           ('tariff', 20, 10, 50, 20, 20, 15, 30), ('quality', 20, 10, 20, 50, 20, 15, 30),
           ('strict', 30, 20, 25, 25, 10, 10, 25)
)
SELECT
    profile, supplier_id,
    round((late * (1 - on_time) + volatility * least(deviation / cap, 1)
           + tariff * exposure + defect * defective)::DECIMAL(38, 10), 1)::DOUBLE AS risk_score,
    CASE WHEN risk_score >= red THEN 'Red'
         WHEN risk_score >= yellow THEN 'Yellow' ELSE 'Green' END AS rag_status,
    rank() OVER (PARTITION BY profile ORDER BY risk_score) AS risk_rank,
    rag_status <> tier AS tier_changed
FROM supplier_measures, profiles
