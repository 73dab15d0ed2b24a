-- Spend without a sound tariff rate, by reason.
-- uses: priced_orders
WITH explained AS (
    SELECT
        *,
        CASE
            WHEN NOT known_supplier THEN 'unknown_supplier'
            WHEN country IS NULL THEN 'no_country'
            WHEN hs_code IS NULL THEN 'no_hs_code'
            WHEN NOT has_rate_row THEN 'no_rate_row'
            WHEN listed_rate IS NULL THEN 'null_rate'
            WHEN EXISTS (
                FROM tariff_reference t
                WHERE t.country = o.country AND t.hs_code = o.hs_code
                  AND t.base_effective_rate <> o.listed_rate
            ) THEN 'conflicting_rates'
        END AS reason
    FROM priced_orders o
)
SELECT
    reason, country, hs_code,
    count(*) AS order_count,
    count(DISTINCT supplier_id) AS supplier_count,
    coalesce(sum(base), 0)::DOUBLE AS base_spend
FROM explained
WHERE reason IS NOT NULL
GROUP BY ALL
