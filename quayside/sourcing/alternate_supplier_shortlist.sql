-- The three best Green offers from other countries for each Red offer.
-- uses: rated_offers
SELECT
    r.supplier_id, r.hs_code,
    if(g.supplier_id IS NULL, 0, row_number() OVER (
        PARTITION BY r.supplier_id, r.hs_code ORDER BY g.price, g.score, g.supplier_id
    ))::INTEGER AS choice_no,
    r.price::DOUBLE AS landed_price,
    g.supplier_id AS alternate_supplier_id,
    g.country AS alternate_country,
    g.score::DOUBLE AS alternate_risk_score,
    g.price::DOUBLE AS alternate_landed_price,
    (r.units * (r.price - g.price))::DOUBLE AS saving_usd
FROM rated_offers r
LEFT JOIN rated_offers g
    ON g.hs_code = r.hs_code AND g.tier = 'Green' AND g.country IS DISTINCT FROM r.country
WHERE r.tier = 'Red'
QUALIFY choice_no <= 3
