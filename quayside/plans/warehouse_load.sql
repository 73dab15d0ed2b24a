-- Control totals of the five tables and the first-occurrence view.
-- uses: po_clean
WITH totals (object_name, row_count, key_count, control_total) AS (
    SELECT 'suppliers', count(*), count(DISTINCT supplier_id), NULL::DOUBLE FROM supplier_master
    UNION ALL SELECT 'purchase_orders', count(*), count(DISTINCT po_id), sum(unit_cost_usd)
    FROM purchase_orders
    UNION ALL SELECT 'clean_purchase_orders', count(*), count(DISTINCT po_id), sum(unit_cost_usd)
    FROM po_clean
    UNION ALL
    SELECT 'tariff_reference', count(*), count(DISTINCT [country, hs_code]),
        sum(base_effective_rate)
    FROM tariff_reference
    UNION ALL
    SELECT 'tariff_scenarios', count(*), count(DISTINCT scenario_name), sum(adjustment_value)
    FROM tariff_scenarios
    UNION ALL SELECT 'quality_defects', count(*), count(DISTINCT defect_id), sum(defect_qty)
    FROM quality_defects
)
SELECT * FROM totals
