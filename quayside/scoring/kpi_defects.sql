-- Defect rate and defective units by supplier name.
-- uses: deliveries, distinct_findings
SELECT
    supplier_name,
    count(DISTINCT po_id) AS delivered_pos,
    count(DISTINCT po_id) FILTER (defect_flag = 'Y') AS defect_pos,
    round((100 * defect_pos / delivered_pos)::DECIMAL(38, 10), 2)::DOUBLE AS defect_rate_pct,
    coalesce(sum(defect_qty), 0)::BIGINT AS total_defect_units,
    count(*) FILTER (defect_flag = 'Y') AS defect_pos_fanout
FROM deliveries JOIN supplier_master USING (supplier_id) LEFT JOIN distinct_findings USING (po_id)
GROUP BY supplier_name
