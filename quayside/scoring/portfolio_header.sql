-- Headline figures over all deliveries.
-- uses: deliveries
SELECT
    count(*) AS delivered_pos,
    coalesce(sum(base), 0)::DOUBLE AS total_base_spend,
    coalesce(sum(landed), 0)::DOUBLE AS total_landed_spend,
    coalesce(sum(duty), 0)::DOUBLE AS total_tariff_exposure_usd,
    if(sum(base) > 0, sum(duty) / sum(base), 0) AS tariff_exposure_pct,
    coalesce(avg(on_time_flag), 0) AS on_time_rate,
    coalesce(avg(if(defect_flag = 'Y', 1, 0)), 0) AS defect_rate
FROM deliveries
