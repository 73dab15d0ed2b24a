-- The last price, or else the product's median, for each order without a cost.
-- uses: priced_orders
WITH donors AS (
    SELECT * FROM priced_orders WHERE unit_cost_usd > 0
), medians AS (
    SELECT hs_code, median(unit_cost_usd::DECIMAL(18, 4)) AS cost FROM donors GROUP BY hs_code
)
SELECT
    o.po_id, o.supplier_id,
    CASE WHEN d.po_id IS NOT NULL THEN 'last_price'
         WHEN m.cost IS NOT NULL THEN 'code_median' ELSE 'none' END AS basis,
    d.po_id AS donor_po_id,
    coalesce(d.unit_cost_usd, m.cost)::DOUBLE AS estimated_unit_cost,
    estimated_unit_cost * o.quantity * (1 + o.rate) AS estimated_landed_spend
FROM priced_orders o
LEFT JOIN donors d
    ON d.supplier_id = o.supplier_id AND d.hs_code = o.hs_code AND d.po_date <= o.po_date
LEFT JOIN medians m ON m.hs_code = o.hs_code
WHERE o.unit_cost_usd IS NULL
QUALIFY row_number() OVER (PARTITION BY o.po_id ORDER BY d.po_date DESC, d.row_seq DESC) = 1
