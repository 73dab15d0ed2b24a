-- Duty by its components, per origin and code.
-- uses: deliveries
WITH parts AS (
    SELECT
        country, hs_code, base, duty, rate,
        coalesce(base_mfn_rate, 0) AS standard,
        coalesce(section_301_rate, 0) AS penalty,
        coalesce(section_122_surcharge, 0) AS surcharge
    FROM deliveries JOIN rate_rows USING (country, hs_code)
    WHERE base IS NOT NULL
)
SELECT
    country, hs_code,
    count(*) AS order_count,
    sum(base)::DOUBLE AS base_spend,
    sum(duty)::DOUBLE AS tariff_dollars,
    sum(base * standard)::DOUBLE AS mfn_dollars,
    sum(base * penalty)::DOUBLE AS section_301_dollars,
    sum(base * surcharge)::DOUBLE AS section_122_dollars,
    sum(duty - base * (standard + penalty + surcharge))::DOUBLE AS unexplained_dollars,
    sum(base * (1 + greatest(0, rate - surcharge)))::DOUBLE AS landed_without_surcharge
FROM parts
GROUP BY country, hs_code
