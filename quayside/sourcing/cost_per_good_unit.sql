-- Offers ranked by landed spend per usable unit.
-- uses: purchases, distinct_findings
WITH rejects AS (
    SELECT po_id, sum(defect_qty) AS rejected
    FROM distinct_findings WHERE defect_qty > 0 GROUP BY po_id
), costs AS (
    SELECT
        hs_code, supplier_id,
        sum(quantity)::BIGINT AS units,
        sum(least(coalesce(rejected, 0), quantity))::BIGINT AS defective_units,
        sum(landed)::DOUBLE AS landed_spend,
        round((landed_spend / nullif(units - defective_units, 0))::DECIMAL(38, 9), 4)::DOUBLE
            AS cost_per_good_unit
    FROM purchases LEFT JOIN rejects USING (po_id)
    GROUP BY hs_code, supplier_id
)
SELECT
    *,
    if(units > defective_units,
       rank() OVER (PARTITION BY hs_code ORDER BY cost_per_good_unit NULLS LAST), NULL)
           AS value_rank
FROM costs
