-- Each scenario's effect on total cost.
-- uses: scenario_results
WITH marked AS (
    SELECT *, scenario_tariff_rate_pct - current_tariff_rate_pct AS change FROM scenario_results
)
SELECT
    scenario_name,
    sum(COLUMNS('landed_spend_usd|delta_spend_usd')::DECIMAL(24, 2))::DOUBLE,
    if(sum(r.current_landed_spend_usd) > 0,
       100 * sum(r.delta_spend_usd) / sum(r.current_landed_spend_usd), 0) AS delta_spend_pct,
    count(*) FILTER (change > 0) AS suppliers_raised,
    count(*) FILTER (change < 0) AS suppliers_lowered,
    first(supplier_id ORDER BY r.delta_spend_usd DESC, supplier_id) FILTER (change > 0)
        AS hardest_hit_supplier_id
FROM marked r
GROUP BY scenario_name
