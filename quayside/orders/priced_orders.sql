-- Clean orders with origin, rate and exact amounts.
-- uses: po_clean, rate_rows
SELECT
    o.*, s.country, s.region,
    s.supplier_id IS NOT NULL AS known_supplier,
    r.row_seq IS NOT NULL AS has_rate_row,
    r.base_effective_rate AS listed_rate,
    coalesce(r.base_effective_rate, 0)::DECIMAL(9, 4) AS rate,
    o.unit_cost_usd::DECIMAL(24, 2) * o.quantity AS base,
    o.unit_cost_usd::DECIMAL(24, 2) * (1 + rate) AS landed_unit,
    landed_unit * o.quantity AS landed,
    landed - base AS duty
FROM po_clean o
LEFT JOIN supplier_master s ON s.supplier_id = o.supplier_id
LEFT JOIN rate_rows r ON r.country = s.country AND r.hs_code = o.hs_code
