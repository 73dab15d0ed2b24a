-- Every offer against all others of its product.
-- uses: quoted_vs_landed_rank, supplier_scorecard
WITH offers AS (
    SELECT
        hs_code, supplier_id, units, landed_price,
        on_time_rate, lead_time_stdev_days, defect_rate_pct
    FROM quoted_vs_landed_rank JOIN supplier_scorecard USING (supplier_id)
), defeats AS (
    SELECT hs_code, o.supplier_id, r.supplier_id AS winner, r.landed_price AS price
    FROM offers o JOIN offers r USING (hs_code)
    WHERE r.landed_price <= o.landed_price AND r.on_time_rate >= o.on_time_rate
        AND r.lead_time_stdev_days <= o.lead_time_stdev_days
        AND r.defect_rate_pct <= o.defect_rate_pct
        AND (r.landed_price, r.on_time_rate, r.lead_time_stdev_days, r.defect_rate_pct)
            <> (o.landed_price, o.on_time_rate, o.lead_time_stdev_days, o.defect_rate_pct)
), best AS (
    FROM defeats d
    ANTI JOIN defeats beaten ON beaten.hs_code = d.hs_code AND beaten.supplier_id = d.winner
    QUALIFY row_number() OVER (PARTITION BY hs_code, supplier_id ORDER BY price, winner) = 1
)
SELECT
    offers.*, winner IS NULL AS on_frontier, winner AS better_supplier_id,
    (units * (landed_price::DECIMAL(19, 4) - price::DECIMAL(19, 4)))::DOUBLE AS saving_usd
FROM offers LEFT JOIN best USING (hs_code, supplier_id)
