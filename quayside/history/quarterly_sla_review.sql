-- Scores per order quarter, against the quarter before.
-- uses: deliveries
WITH quarters AS (
    SELECT
        supplier_id, year(po_date) AS po_year, quarter(po_date) AS part,
        count(*) AS delivered_pos,
        round(avg(on_time_flag)::DECIMAL(38, 12), 4) AS on_time,
        round(avg(if(defect_flag = 'Y', 1, 0))::DECIMAL(38, 12), 4) AS defective,
        round((30 * avg(1 - on_time_flag) + least(stddev_pop(lead_time_days), 20)
               + 25 * if(sum(base) > 0, sum(duty) / sum(base), 0)
               + 25 * avg(if(defect_flag = 'Y', 1, 0)))::DECIMAL(38, 10), 1) AS score,
        CASE WHEN score >= 30 THEN 'Red' WHEN score >= 15 THEN 'Yellow' ELSE 'Green' END AS tier
    FROM deliveries
    WHERE known_supplier AND po_date IS NOT NULL
    GROUP BY supplier_id, po_year, part
)
SELECT
    c.supplier_id, concat(c.po_year, '-Q', c.part) AS po_quarter, c.delivered_pos,
    c.on_time::DOUBLE AS on_time_rate, c.defective::DOUBLE AS defect_rate_pct,
    c.score::DOUBLE AS composite_risk_score, c.tier AS rag_status,
    p.score::DOUBLE AS prior_risk_score,
    (c.tier <> p.tier) IS TRUE AS tier_changed,
    (c.score - p.score >= 5) IS TRUE AS score_surge,
    (p.on_time - c.on_time >= 0.05) IS TRUE AS delivery_drop,
    (c.defective - p.defective >= 0.02) IS TRUE AS quality_warning
FROM quarters c
LEFT JOIN quarters p
    ON p.supplier_id = c.supplier_id AND 4 * p.po_year + p.part = 4 * c.po_year + c.part - 1
