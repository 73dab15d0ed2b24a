-- The change in each product's landed spend by cause. Amounts at earlier means are rounded to
-- cents in whole numbers, since decimals are divided as doubles.
-- uses: purchases
WITH sums AS (
    SELECT
        hs_code, supplier_id, 4 * year(po_date) + quarter(po_date) - 1 AS period,
        sum(quantity) AS units, sum(base) AS base_sum, sum(duty) AS duty_sum
    FROM purchases
    WHERE po_date IS NOT NULL
    GROUP BY GROUPING SETS ((hs_code, period, supplier_id), (hs_code, period))
), paired AS (
    SELECT
        now.*, was.base_sum + was.duty_sum AS prior_spend,
        (((was.base_sum * 200)::HUGEINT * now.units + was.units) // (2 * was.units))
            ::DECIMAL(30, 0) * 0.01 AS old_base,
        (sign(was.duty_sum)
            * (((abs(was.duty_sum) * 2000000)::HUGEINT * now.units + 10000 * was.units)
               // (20000 * was.units)))::DECIMAL(30, 0) * 0.01 AS old_duty
    FROM sums now
    JOIN sums was
        ON was.hs_code = now.hs_code AND was.period = now.period - 1
        AND was.supplier_id IS NOT DISTINCT FROM now.supplier_id
), repriced AS (
    SELECT hs_code, period, sum(if(supplier_id IS NULL, 0, base_sum - old_base)) AS dearer
    FROM paired
    GROUP BY hs_code, period
)
SELECT
    hs_code, concat(period // 4, '-Q', period % 4 + 1) AS po_quarter,
    prior_spend::DOUBLE AS prior_landed_spend,
    (old_base + old_duty - prior_spend)::DOUBLE AS volume_effect,
    dearer::DOUBLE AS price_effect,
    (base_sum - old_base - dearer)::DOUBLE AS mix_effect,
    (duty_sum - old_duty)::DOUBLE AS duty_effect,
    (base_sum + duty_sum)::DOUBLE AS landed_spend
FROM paired JOIN repriced USING (hs_code, period)
WHERE supplier_id IS NULL
UNION ALL
SELECT
    hs_code, concat(period // 4, '-Q', period % 4 + 1), coalesce(was, 0)::DOUBLE,
    coalesce(now, -was)::DOUBLE, 0, 0, 0, coalesce(now, 0)::DOUBLE
FROM (SELECT hs_code, period, base_sum + duty_sum AS now FROM sums WHERE supplier_id IS NULL)
FULL JOIN (
    SELECT hs_code, period + 1 AS period, base_sum + duty_sum AS was
    FROM sums WHERE supplier_id IS NULL
) USING (hs_code, period)
JOIN (SELECT hs_code, min(period) AS first_period FROM sums GROUP BY hs_code) USING (hs_code)
WHERE (was IS NULL OR now IS NULL)
    AND period > first_period AND period <= (SELECT max(period) FROM sums)
