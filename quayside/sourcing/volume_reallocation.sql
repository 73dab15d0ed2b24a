-- Red volume poured into the room of Green suppliers, as overlaps of running totals.
-- uses: rated_offers
WITH givers AS (
    SELECT *, sum(units) OVER (PARTITION BY hs_code ORDER BY score DESC, supplier_id) AS up_to
    FROM rated_offers WHERE tier = 'Red'
), takers AS (
    SELECT
        *, units // 2 AS room,
        sum(units // 2) OVER (PARTITION BY hs_code ORDER BY price, supplier_id) AS up_to
    FROM rated_offers WHERE tier = 'Green'
), moves AS (
    SELECT
        hs_code, g.supplier_id AS from_supplier_id, t.supplier_id AS to_supplier_id,
        least(g.up_to, t.up_to) - greatest(g.up_to - g.units, t.up_to - t.room) AS moved,
        t.price - g.price AS price_change
    FROM givers g JOIN takers t USING (hs_code)
    UNION ALL
    SELECT
        hs_code, supplier_id, NULL,
        least(units,
            up_to - (SELECT coalesce(sum(room), 0) FROM takers t WHERE t.hs_code = g.hs_code)),
        NULL
    FROM givers g
)
SELECT
    hs_code, from_supplier_id, to_supplier_id, moved::BIGINT AS units,
    (moved::BIGINT * price_change)::DOUBLE AS cost_change_usd
FROM moves
WHERE moved > 0
