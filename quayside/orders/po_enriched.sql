-- Clean orders with origin, rate and amounts.
-- uses: priced_orders
SELECT
    * EXCLUDE (known_supplier, has_rate_row, listed_rate, rate, base, landed_unit, landed, duty),
    rate AS base_effective_rate,
    base::DOUBLE AS base_spend_usd,
    landed_unit::DOUBLE AS landed_cost_per_unit,
    landed::DOUBLE AS landed_spend_usd,
    duty::DOUBLE AS tariff_dollars
FROM priced_orders
