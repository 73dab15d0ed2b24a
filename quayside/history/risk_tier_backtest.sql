-- A quarter's deliveries, by the tier that their supplier had at the end of the one before.
-- uses: deliveries, quarterly_sla_review
WITH known_in_time AS (
    SELECT
        supplier_id, concat(year(po_date), '-Q', quarter(po_date)) AS po_quarter,
        round((30 * (1 - avg(on_time_flag)) + least(stddev_pop(lead_time_days), 20)
               + 25 * if(sum(base) > 0, sum(duty) / sum(base), 0)
               + 25 * avg(if(defect_flag = 'Y', 1, 0)))::DECIMAL(38, 10), 1) AS score,
        CASE WHEN score < 15 THEN 'Green' WHEN score < 30 THEN 'Yellow' ELSE 'Red' END AS rag_status
    FROM deliveries
    WHERE actual_delivery_date < date_trunc('quarter', po_date) + INTERVAL 3 MONTH
    GROUP BY supplier_id, po_quarter
)
SELECT
    now.po_quarter,
    earlier.rag_status AS prior_rag,
    count(DISTINCT o.supplier_id) AS suppliers,
    count(DISTINCT o.supplier_id) FILTER (now.rag_status = earlier.rag_status)
        AS same_tier_suppliers,
    count(DISTINCT o.supplier_id) FILTER (now.rag_status = 'Red') AS red_suppliers,
    count(*) AS delivered_pos,
    round(avg(on_time_flag)::DECIMAL(38, 12), 4)::DOUBLE AS on_time_rate,
    round(avg(if(defect_flag = 'Y', 1, 0))::DECIMAL(38, 12), 4)::DOUBLE AS defect_rate_pct
FROM (SELECT *, po_date - INTERVAL 3 MONTH AS before FROM deliveries) o
JOIN quarterly_sla_review now
    ON now.supplier_id = o.supplier_id
    AND now.po_quarter = concat(year(po_date), '-Q', quarter(po_date))
JOIN known_in_time earlier
    ON earlier.supplier_id = o.supplier_id
    AND earlier.po_quarter = concat(year(before), '-Q', quarter(before))
GROUP BY now.po_quarter, earlier.rag_status
