-- Each scenario on every order's own rate.
-- uses: priced_orders, scenario_terms
WITH repriced AS (
    SELECT
        *,
        base * (1 + if(country = 'United States', 0, greatest(kept * rate + added, lowest)))
            AS new_landed
    FROM priced_orders, scenario_terms
    WHERE base IS NOT NULL AND po_status IN ('Delivered', 'Open', 'In Transit')
)
SELECT
    scenario_name,
    if(po_status = 'Delivered', 'delivered', 'on_order') AS book,
    country, hs_code,
    count(*) AS order_count,
    sum(base)::DOUBLE AS base_spend,
    sum(landed)::DOUBLE AS current_landed_spend,
    sum(new_landed)::DOUBLE AS scenario_landed_spend,
    sum(new_landed - landed)::DOUBLE AS delta_spend
FROM repriced
GROUP BY ALL
