-- Each supplier's volume and prices per product, with its score and tier.
-- uses: purchases, supplier_measures
SELECT
    hs_code, supplier_id, o.country, score, tier,
    sum(quantity)::BIGINT AS units,
    round((sum(base) / units)::DECIMAL(38, 9), 4) AS quoted,
    round((sum(landed) / units)::DECIMAL(38, 9), 4) AS price
FROM purchases o JOIN supplier_measures USING (supplier_id)
GROUP BY hs_code, supplier_id, o.country, score, tier
