-- Every supplier's measures before rounding, with its score and tier.
-- uses: deliveries
SELECT
    s.supplier_id, s.supplier_name, s.country, s.region, s.primary_category,
    count(o.po_id) AS delivered_pos,
    count(*) FILTER (on_time_flag = 1) AS on_time_pos,
    count(*) FILTER (defect_flag = 'Y') AS defect_pos,
    on_time_pos / greatest(delivered_pos, 1) AS on_time,
    defect_pos / greatest(delivered_pos, 1) AS defective,
    coalesce(avg(lead_time_days), 0) AS mean_days,
    coalesce(median(lead_time_days), 0) AS median_days,
    coalesce(stddev_pop(lead_time_days), 0) AS deviation,
    coalesce(avg(customs_clearance_days), 0) AS customs,
    coalesce(sum(base), 0) AS base_sum,
    coalesce(sum(landed), 0) AS landed_sum,
    if(base_sum > 0, (landed_sum - base_sum) / base_sum, 0) AS exposure,
    30 * (1 - on_time) + least(deviation, 20) + 25 * defective AS points_without_tariff,
    round((points_without_tariff + 25 * exposure)::DECIMAL(38, 10), 1) AS score,
    CASE WHEN score >= 30 THEN 'Red' WHEN score >= 15 THEN 'Yellow' ELSE 'Green' END AS tier
FROM supplier_master s LEFT JOIN deliveries o ON o.supplier_id = s.supplier_id
GROUP BY s.supplier_id, s.supplier_name, s.country, s.region, s.primary_category
