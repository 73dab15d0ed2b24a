-- The quality log of the order export.
-- uses: po_clean
SELECT
    count(*) AS raw_po_count,
    count(DISTINCT po_id) AS clean_po_count,
    raw_po_count - clean_po_count AS duplicate_po_count,
    count(*) - count(unit_cost_usd) AS missing_cost_count,
    count(*) FILTER (po_status = 'In Transit') AS in_transit_count,
    (SELECT count(*) FROM po_clean WHERE po_status = 'Delivered') AS delivered_count,
    count(*) FILTER (incoterm <> upper(incoterm)) AS inconsistent_incoterm_count
FROM purchase_orders
