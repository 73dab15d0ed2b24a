-- The deliveries that are evidence of a price.
-- uses: deliveries
SELECT * FROM deliveries
WHERE known_supplier AND hs_code IS NOT NULL AND quantity > 0 AND unit_cost_usd > 0
