-- All measures per sourcing region.
-- uses: deliveries
SELECT
    region,
    count(*) AS delivered_pos,
    coalesce(sum(base), 0)::DOUBLE AS total_base_spend,
    coalesce(sum(landed), 0)::DOUBLE AS total_landed_spend,
    coalesce(sum(duty), 0)::DOUBLE AS tariff_dollars,
    if(sum(base) > 0, sum(duty) / sum(base), 0) AS tariff_exposure_pct,
    avg(on_time_flag) AS on_time_rate,
    avg(if(defect_flag = 'Y', 1, 0)) AS defect_rate_pct,
    avg(lead_time_days) AS avg_lead_time_days,
    stddev_pop(lead_time_days) AS lead_time_stdev_days,
    coalesce(avg(customs_clearance_days), 0) AS avg_customs_days,
    round((30 * (1 - on_time_rate) + least(lead_time_stdev_days, 20)
           + 25 * (tariff_exposure_pct + defect_rate_pct))::DECIMAL(38, 10), 1)::DOUBLE
        AS composite_risk_score,
    CASE WHEN composite_risk_score < 15 THEN 'Green'
         WHEN composite_risk_score < 30 THEN 'Yellow' ELSE 'Red' END AS rag_status
FROM (
    SELECT * REPLACE (
        array_to_string(list_transform(
            regexp_extract_all(
                regexp_replace(region, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g'),
                '\p{L}+|\P{L}+'),
            lambda run: upper(run[1]) || lower(run[2:])), '') AS region)
    FROM deliveries
)
GROUP BY region
