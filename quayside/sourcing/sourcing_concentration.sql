-- Each product's dependence on single suppliers, countries and Red suppliers.
-- uses: deliveries, supplier_measures
WITH shares AS (
    SELECT
        hs_code, supplier_id, tier,
        sum(landed) AS spend,
        spend / sum(spend) OVER (PARTITION BY hs_code) AS own_share,
        sum(spend) OVER (PARTITION BY hs_code, o.country) / sum(spend) OVER (PARTITION BY hs_code)
            AS country_share
    FROM deliveries o JOIN supplier_measures USING (supplier_id)
    WHERE hs_code IS NOT NULL AND landed > 0
    GROUP BY hs_code, supplier_id, o.country, tier
)
SELECT
    hs_code,
    sum(spend)::DOUBLE AS landed_spend,
    count(*) AS supplier_count,
    first(supplier_id ORDER BY spend DESC, supplier_id) AS top_supplier_id,
    max(own_share) AS top_supplier_share,
    sum(own_share * own_share) AS supplier_hhi,
    sum(own_share * country_share) AS country_hhi,
    sum(if(tier = 'Red', own_share, 0)) AS red_share
FROM shares
GROUP BY hs_code
