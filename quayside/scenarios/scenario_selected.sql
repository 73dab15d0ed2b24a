-- The scenario 'Trade freeze' on unrounded figures, with a total.
-- uses: supplier_measures, scenario_terms
WITH priced AS (
    SELECT
        false AS is_total, supplier_id, supplier_name, country,
        base_sum::DOUBLE AS base_spend,
        exposure AS current_effective_rate,
        if(country = 'United States', 0,
            coalesce(greatest(kept * exposure + added, lowest), exposure))
            AS scenario_new_rate,
        base_spend * (1 + scenario_new_rate) AS scenario_landed_spend,
        base_spend * (scenario_new_rate - exposure) AS delta_vs_current
    FROM supplier_measures LEFT JOIN scenario_terms ON scenario_name = 'Trade freeze'
)
SELECT * FROM priced
UNION ALL BY NAME
SELECT true AS is_total, 'TOTAL' AS supplier_name, coalesce(fsum(COLUMNS('spend|delta')), 0)
FROM priced
