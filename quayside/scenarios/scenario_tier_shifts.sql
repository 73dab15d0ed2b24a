-- The suppliers whose tier a scenario would change.
-- uses: supplier_measures, scenario_terms
WITH rated AS (
    SELECT
        *,
        if(country = 'United States' OR base_sum <= 0, 0, greatest(kept * exposure + added, lowest))
            AS rate
    FROM supplier_measures, scenario_terms
)
SELECT
    scenario_name, supplier_id,
    score::DOUBLE AS current_risk_score,
    round((points_without_tariff + 25 * rate)::DECIMAL(38, 10), 1)::DOUBLE AS scenario_risk_score,
    tier AS current_rag,
    CASE WHEN scenario_risk_score < 15 THEN 'Green'
         WHEN scenario_risk_score < 30 THEN 'Yellow' ELSE 'Red' END AS scenario_rag,
    round(landed_sum, 2)::DOUBLE AS total_landed_spend
FROM rated
WHERE scenario_rag <> tier
