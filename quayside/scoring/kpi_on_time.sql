-- On-time delivery by supplier name and origin.
-- uses: deliveries
SELECT
    supplier_name, o.country, o.region,
    count(*) AS delivered_pos,
    sum(on_time_flag)::BIGINT AS on_time_pos,
    round((100 * avg(on_time_flag))::DECIMAL(38, 10), 2)::DOUBLE AS on_time_rate_pct
FROM deliveries o JOIN supplier_master USING (supplier_id)
GROUP BY ALL
