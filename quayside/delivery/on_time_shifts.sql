-- Each supplier's clearest lasting divide into orders before and from a month, by on-time rate.
-- uses: po_clean
WITH dated AS (
    SELECT
        supplier_id, strftime(po_date, '%Y-%m') AS po_month, on_time_flag,
        dense_rank() OVER (PARTITION BY supplier_id ORDER BY po_month) <= 3 AS is_first,
        dense_rank() OVER (PARTITION BY supplier_id ORDER BY po_month DESC) <= 3 AS is_latest
    FROM po_clean
    WHERE po_status = 'Delivered' AND po_date IS NOT NULL
), divides AS (
    SELECT
        supplier_id, shift_month,
        count(*) FILTER (po_month < shift_month) AS orders_before,
        count(*) FILTER (po_month >= shift_month) AS orders_after,
        avg(on_time_flag) FILTER (po_month < shift_month) AS on_time_rate_before,
        avg(on_time_flag) FILTER (po_month >= shift_month) AS on_time_rate_after,
        avg(on_time_flag) FILTER (po_month < shift_month AND is_first) AS first_rate,
        avg(on_time_flag) FILTER (po_month >= shift_month AND is_latest) AS latest_rate,
        sign(on_time_rate_after - on_time_rate_before) AS direction,
        (on_time_rate_before + on_time_rate_after) / 2 AS halfway,
        count(*) * entropy(on_time_flag)
            - orders_before * entropy(on_time_flag) FILTER (po_month < shift_month)
            - orders_after * entropy(on_time_flag) FILTER (po_month >= shift_month) AS bits_saved
    FROM (SELECT DISTINCT supplier_id, po_month AS shift_month FROM dated)
    JOIN dated USING (supplier_id)
    GROUP BY supplier_id, shift_month
)
SELECT
    * EXCLUDE (first_rate, latest_rate, direction, halfway, bits_saved),
    round(direction * sqrt(2 * ln(2) * abs(bits_saved)), 6) AS z_score
FROM divides
WHERE abs(z_score) >= 3.5
    AND round(direction * (halfway - first_rate), 6) > 0
    AND round(direction * (latest_rate - halfway), 6) > 0
QUALIFY row_number() OVER (PARTITION BY supplier_id ORDER BY abs(z_score) DESC, shift_month) = 1
