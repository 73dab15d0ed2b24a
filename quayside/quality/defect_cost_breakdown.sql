-- Findings valued at landed cost, by type and resolution.
-- uses: priced_orders, distinct_findings
SELECT
    upper(regexp_replace(
        COLUMNS('defect_type|resolution'), '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g')),
    count(*) AS findings,
    count(*) - count(o.po_id) AS unmatched_findings,
    coalesce(sum(defect_qty) FILTER (defect_qty > 0), 0)::BIGINT AS defect_units,
    coalesce(sum(defect_qty * landed_unit) FILTER (defect_qty > 0), 0)::DOUBLE AS landed_value,
    avg(detected_date - actual_delivery_date) AS avg_days_to_detect
FROM distinct_findings f LEFT JOIN priced_orders o ON o.po_id = f.po_id
GROUP BY ALL
