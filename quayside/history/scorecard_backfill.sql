-- Month-end scorecards from 2024-07 to 2026-06, each computed afresh.
-- uses: deliveries
WITH month_ends AS (
    SELECT last_day(DATE '2024-07-01' + to_months(step)) AS month_end FROM range(24) AS t (step)
), measured AS (
    SELECT
        month_end, s.supplier_id,
        count(po_id) AS delivered_pos,
        coalesce(avg(on_time_flag), 0) AS on_time,
        coalesce(stddev_pop(lead_time_days), 0) AS deviation,
        coalesce(sum(landed), 0) AS landed_sum,
        if(sum(base) > 0, sum(duty) / sum(base), 0) AS exposure,
        avg(if(defect_flag = 'Y', 1, 0)) AS defective
    FROM month_ends
    JOIN supplier_master s ON coalesce(onboarded_date <= month_end, true)
    LEFT JOIN deliveries o ON o.supplier_id = s.supplier_id AND actual_delivery_date <= month_end
    GROUP BY month_end, s.supplier_id
)
SELECT
    strftime(month_end, '%Y-%m') AS snapshot_tag, supplier_id, delivered_pos,
    round(on_time::DECIMAL(38, 12), 4)::DOUBLE AS on_time_rate,
    round(deviation::DECIMAL(38, 10), 1)::DOUBLE AS lead_time_stdev_days,
    round(landed_sum, 2)::DOUBLE AS total_landed_spend,
    round(exposure::DECIMAL(38, 12), 4)::DOUBLE AS tariff_exposure_pct,
    round(defective::DECIMAL(38, 12), 4)::DOUBLE AS defect_rate_pct,
    round((30 * (1 - on_time) + least(deviation, 20) + 25 * (exposure + defective))
          ::DECIMAL(38, 10), 1)::DOUBLE AS composite_risk_score,
    CASE WHEN composite_risk_score < 15 THEN 'Green'
         WHEN composite_risk_score < 30 THEN 'Yellow' ELSE 'Red' END AS rag_status
FROM measured
