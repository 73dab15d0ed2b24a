-- Repeated keys and references without a parent.
WITH found (check_name, key_value, row_count) AS (
    SELECT 'duplicate_supplier', supplier_id, count(*)
    FROM supplier_master GROUP BY supplier_id HAVING count(*) > 1
    UNION ALL SELECT 'duplicate_scenario', scenario_name, count(*)
    FROM tariff_scenarios GROUP BY scenario_name HAVING count(*) > 1
    UNION ALL SELECT 'duplicate_tariff', country || '|' || hs_code, count(*)
    FROM tariff_reference GROUP BY country, hs_code HAVING count(*) > 1
    UNION ALL SELECT 'duplicate_defect', defect_id, count(*)
    FROM quality_defects GROUP BY defect_id HAVING count(*) > 1
    UNION ALL SELECT 'order_unknown_supplier', supplier_id, count(*)
    FROM purchase_orders ANTI JOIN supplier_master USING (supplier_id) GROUP BY supplier_id
    UNION ALL SELECT 'defect_unknown_supplier', supplier_id, count(*)
    FROM quality_defects ANTI JOIN supplier_master USING (supplier_id) GROUP BY supplier_id
    UNION ALL SELECT 'defect_unknown_order', po_id, count(*)
    FROM quality_defects ANTI JOIN purchase_orders USING (po_id) GROUP BY po_id
)
SELECT * FROM found WHERE key_value IS NOT NULL
