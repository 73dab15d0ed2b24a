-- Mean and deviation of lead time by supplier name.
-- uses: deliveries
SELECT
    supplier_name,
    count(*) AS n_pos,
    round(avg(actual_delivery_date - po_date)::DECIMAL(38, 10), 1)::DOUBLE AS avg_lead_time_days,
    round(stddev_pop(actual_delivery_date - po_date)::DECIMAL(38, 10), 1)::DOUBLE
        AS lead_time_stdev_days
FROM deliveries JOIN supplier_master USING (supplier_id)
GROUP BY ALL
