-- The ways in which each order contradicts the inspection log.
-- uses: po_clean, distinct_findings
WITH checked AS (
    SELECT
        o.po_id, o.supplier_id,
        count(f.defect_id) AS findings,
        coalesce(sum(f.defect_qty), 0)::BIGINT AS defect_units,
        [
            if(o.defect_flag = 'Y' AND findings = 0, 'flag_without_log', NULL),
            if(o.defect_flag IS DISTINCT FROM 'Y' AND findings > 0, 'log_without_flag', NULL),
            if(bool_or(f.supplier_id <> o.supplier_id), 'supplier_differs', NULL),
            if(findings > 0 AND defect_units > o.quantity, 'units_exceed_quantity', NULL),
            if(bool_or(f.detected_date < o.actual_delivery_date), 'detected_before_delivery', NULL)
        ] AS issues
    FROM po_clean o LEFT JOIN distinct_findings f ON f.po_id = o.po_id
    GROUP BY o.po_id, o.supplier_id, o.defect_flag, o.quantity
)
SELECT po_id, unnest(list_distinct(issues)) AS issue, supplier_id, findings, defect_units
FROM checked
