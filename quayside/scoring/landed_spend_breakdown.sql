-- Suppliers by landed spend, with shares and running shares.
-- uses: supplier_scorecard
WITH ranked AS (
    SELECT
        supplier_id, supplier_name, total_base_spend, tariff_dollars, total_landed_spend,
        row_number() OVER by_spend AS spend_rank,
        sum(total_landed_spend::DECIMAL(24, 2)) OVER by_spend AS so_far,
        sum(total_landed_spend::DECIMAL(24, 2)) OVER () AS whole
    FROM supplier_scorecard
    WINDOW by_spend AS (ORDER BY total_landed_spend DESC, supplier_id)
)
SELECT
    * EXCLUDE (so_far, whole),
    if(whole > 0, total_landed_spend / whole, 0) AS spend_share,
    if(whole > 0, so_far / whole, 0) AS cumulative_share
FROM ranked
