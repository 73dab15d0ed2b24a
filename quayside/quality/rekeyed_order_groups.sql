-- Equal purchases chained by order dates at most three days apart.
-- uses: po_clean
WITH RECURSIVE live AS (
    SELECT * FROM po_clean WHERE po_status IS DISTINCT FROM 'Cancelled'
), links AS (
    SELECT a.po_id, b.po_id AS other
    FROM live a JOIN live b USING (supplier_id, hs_code, quantity, unit_cost_usd)
    WHERE abs(a.po_date - b.po_date) <= 3 AND a.po_id <> b.po_id
), reach AS (
    SELECT * FROM links
    UNION SELECT r.po_id, l.other FROM reach r JOIN links l ON l.po_id = r.other
)
SELECT
    o.po_id, o.supplier_id,
    first(m.po_id ORDER BY m.po_date, m.row_seq) AS original_po_id,
    count(*) AS group_size,
    (o.po_date - min(m.po_date))::INTEGER AS days_after_original,
    if(o.po_id = original_po_id, 0, o.quantity * o.unit_cost_usd::DOUBLE) AS excess_base_spend
FROM reach r JOIN live o ON o.po_id = r.po_id JOIN live m ON m.po_id = r.other
GROUP BY o.po_id, o.supplier_id, o.po_date, o.quantity, o.unit_cost_usd
