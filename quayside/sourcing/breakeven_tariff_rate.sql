-- The rate at which a foreign origin costs as much as domestic supply.
-- uses: purchases
WITH home AS (
    SELECT hs_code, sum(landed) / sum(quantity) AS domestic_price
    FROM purchases WHERE country = 'United States' GROUP BY hs_code
)
SELECT
    hs_code, country,
    sum(quantity)::BIGINT AS units,
    sum(base) / units AS quoted_price,
    rate::DOUBLE AS current_rate,
    domestic_price,
    round((domestic_price / quoted_price - 1)::DECIMAL(38, 12), 4)::DOUBLE AS breakeven_rate,
    rate < breakeven_rate::DECIMAL(24, 4) AS still_cheaper
FROM purchases LEFT JOIN home USING (hs_code)
WHERE country <> 'United States'
GROUP BY hs_code, country, rate, domestic_price
