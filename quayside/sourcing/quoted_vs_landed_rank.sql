-- Offers ranked before and after duty.
-- uses: rated_offers
SELECT
    hs_code, supplier_id, country, units,
    quoted::DOUBLE AS quoted_price,
    price::DOUBLE AS landed_price,
    rank() OVER (PARTITION BY hs_code ORDER BY quoted) AS quoted_rank,
    rank() OVER (PARTITION BY hs_code ORDER BY price) AS landed_rank,
    quoted_rank = 1 AND landed_rank > 1 AS false_bargain
FROM rated_offers
