-- The rule that each failing column of a supplier, rate, scenario or finding breaks.
WITH records AS (
    SELECT 'supplier_master' AS table_name, supplier_id AS record_key, to_json(t) AS content
    FROM supplier_master t
    UNION ALL SELECT 'tariff_reference', row_seq::VARCHAR, to_json(t) FROM tariff_reference t
    UNION ALL SELECT 'tariff_scenarios', scenario_name, to_json(t) FROM tariff_scenarios t
    UNION ALL SELECT 'quality_defects', defect_id, to_json(t) FROM quality_defects t
), cells AS (
    SELECT *, content ->> column_name AS cell
    FROM (SELECT *, unnest(json_keys(content)) AS column_name FROM records)
)
SELECT DISTINCT
    table_name, record_key, column_name,
    CASE
        WHEN cell IS NULL THEN 'required'
        WHEN regexp_matches(column_name, '_(rate|surcharge)$')
         AND try_cast(cell AS DOUBLE) NOT BETWEEN 0 AND 1 THEN 'out_of_range'
        WHEN column_name = 'defect_qty' AND try_cast(cell AS DOUBLE) <= 0 THEN 'out_of_range'
        WHEN column_name = 'region' AND cell NOT IN ('Domestic', 'Nearshore', 'Offshore')
          OR column_name = 'usmca_qualifying' AND cell NOT IN ('Y', 'N', 'N/A')
          OR column_name = 'adjustment_type' AND cell NOT IN ('Additive', 'Absolute')
          OR column_name = 'resolution'
         AND cell NOT IN ('Replaced', 'Credited', 'Returned', 'Pending') THEN 'not_allowed'
    END AS rule
FROM cells
WHERE rule IS NOT NULL
