-- Each scenario on the blended exposure of four groupings.
-- uses: priced_orders, scenario_terms
WITH labelled AS (
    SELECT
        *,
        unnest(['country', 'product_category', 'po_year_month', 'all']) AS grouped_by,
        unnest([country, product_category, strftime(po_date, '%Y-%m'), NULL]) AS group_value
    FROM priced_orders
), blended AS (
    SELECT
        grouped_by, group_value,
        coalesce(sum(base) FILTER (po_status = 'Delivered'), 0) AS base_sum,
        coalesce(sum(duty) FILTER (po_status = 'Delivered'), 0) AS duty_sum,
        if(base_sum > 0, duty_sum / base_sum, 0) AS exposure,
        bool_and(country IS NOT DISTINCT FROM 'United States') AS domestic
    FROM labelled
    GROUP BY grouped_by, group_value
)
SELECT
    scenario_name, grouped_by, group_value,
    base_sum::DOUBLE AS total_base_spend,
    (base_sum + duty_sum)::DOUBLE AS total_landed_spend,
    coalesce(adjustment_value, 0)::DOUBLE AS selected_adjustment,
    if(domestic, 0, greatest(kept * exposure + added, lowest)) AS scenario_new_rate,
    base_sum * (1 + scenario_new_rate) AS scenario_landed_spend,
    base_sum * (scenario_new_rate - exposure) - if(base_sum > 0, 0, duty_sum) AS delta_spend,
    if(total_landed_spend = 0, 0, delta_spend / total_landed_spend) AS delta_spend_fraction
FROM blended, scenario_terms
