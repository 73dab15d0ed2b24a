-- Every raw row with its place within its order and its own tariff lookup.
-- uses: rate_rows
SELECT
    o.row_seq, o.po_id,
    row_number() OVER same_order AS occurrence_no,
    (row_number() OVER same_order = 1)::INTEGER AS is_first_occurrence,
    min(o.row_seq) OVER same_order AS first_row_seq,
    coalesce(s.country, '') AS supplier_country,
    concat(s.country, '|', o.hs_code) AS tariff_key,
    coalesce(r.base_effective_rate, 0)::DECIMAL(9, 4) AS effective_tariff_rate,
    (o.unit_cost_usd::DECIMAL(24, 2) * (1 + effective_tariff_rate) * o.quantity)::DOUBLE
        AS landed_cost_total
FROM purchase_orders o
LEFT JOIN supplier_master s ON s.supplier_id = o.supplier_id
LEFT JOIN rate_rows r ON r.country = s.country AND r.hs_code = o.hs_code
WINDOW same_order AS (PARTITION BY o.po_id ORDER BY o.row_seq)
