-- Spend where the supplier's qualification and the tariff sheet disagree.
-- uses: deliveries
WITH judged AS (
    SELECT
        o.*,
        '[\t-\r\x85\p{Z}]*[Yy][\t-\r\x85\p{Z}]*' AS yes,
        CASE
            WHEN regexp_full_match(s.usmca_qualifying, yes)
                THEN if(rate > 0, 'duty_despite_qualification', NULL)
            WHEN regexp_full_match(r.usmca_qualifying, yes) THEN 'preference_without_qualification'
        END AS finding
    FROM deliveries o
    JOIN supplier_master s ON s.supplier_id = o.supplier_id
    JOIN rate_rows r ON r.country = o.country AND r.hs_code = o.hs_code
)
SELECT
    supplier_id, hs_code, country, finding,
    count(*) AS order_count,
    coalesce(sum(base), 0)::DOUBLE AS base_spend,
    coalesce(sum(duty), 0)::DOUBLE AS tariff_dollars
FROM judged
WHERE finding IS NOT NULL
GROUP BY ALL
