-- Lead-time percentiles by origin and freight mode, with subtotals.
-- uses: deliveries
WITH routes AS (
    SELECT
        ['country,freight_mode', 'country', NULL, 'all'][grouping(country, freight_mode) + 1]
            AS grouped_by,
        country, freight_mode,
        count(*) AS order_count,
        list(lead_time_days ORDER BY lead_time_days) AS rising
    FROM deliveries
    WHERE po_date IS NOT NULL AND actual_delivery_date IS NOT NULL
    GROUP BY ROLLUP (country, freight_mode)
    HAVING count(*) > 0
)
SELECT
    * EXCLUDE (rising),
    rising[(50 * order_count + 99) // 100] AS p50_days,
    rising[(90 * order_count + 99) // 100] AS p90_days,
    rising[(99 * order_count + 99) // 100] AS p99_days
FROM routes
