-- Spend and risk per region, with its safest proven supplier and the one with most duty.
-- uses: supplier_measures
WITH active AS (
    SELECT
        * EXCLUDE (region),
        array_to_string(list_transform(
            regexp_extract_all(
                regexp_replace(region, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g'),
                '\p{L}+|\P{L}+'),
            lambda run: upper(run[1]) || lower(run[2:])), '') AS region,
        round(landed_sum, 2) AS spend,
        round(landed_sum - base_sum, 2) AS duty,
        delivered_pos >= 20 AS proven
    FROM supplier_measures
    WHERE delivered_pos > 0
)
SELECT
    region,
    count(*) AS suppliers,
    sum(spend)::DOUBLE AS landed_spend,
    sum(duty)::DOUBLE AS tariff_dollars,
    round((sum(on_time_pos) / sum(delivered_pos))::DECIMAL(38, 12), 4)::DOUBLE AS on_time_rate,
    count(*) FILTER (tier = 'Red') AS red_suppliers,
    sum(if(tier = 'Red', spend, 0))::DOUBLE AS red_spend,
    first(supplier_id ORDER BY score, supplier_id) FILTER (proven) AS safest_supplier_id,
    first(supplier_name ORDER BY score, supplier_id) FILTER (proven) AS safest_supplier_name,
    min(score::DOUBLE) FILTER (proven) AS safest_risk_score,
    first(supplier_id ORDER BY -duty, supplier_id) FILTER (duty > 0) AS top_duty_supplier_id,
    first(supplier_name ORDER BY -duty, supplier_id) FILTER (duty > 0) AS top_duty_supplier_name,
    max(duty::DOUBLE) FILTER (duty > 0) AS top_duty_dollars
FROM active
GROUP BY region
