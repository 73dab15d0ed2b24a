-- Orders under way on 2026-06-30 whose rate on arrival will be another, as far as then published.
-- uses: priced_orders, rate_rows
WITH entries AS (
    SELECT country, hs_code, effective_date AS valid_from, base_effective_rate AS new_rate
    FROM tariff_revisions
    WHERE COLUMNS(*) IS NOT NULL AND epoch(published_at) < epoch(DATE '2026-07-01')
    QUALIFY row_number() OVER (
        PARTITION BY country, hs_code, effective_date ORDER BY published_at DESC, revision_id DESC
    ) = 1
    UNION ALL
    SELECT country, hs_code, DATE '-infinity', base_effective_rate
    FROM rate_rows WHERE base_effective_rate IS NOT NULL
), changes AS (
    FROM entries
    QUALIFY new_rate IS DISTINCT FROM
        lag(new_rate) OVER (PARTITION BY country, hs_code ORDER BY valid_from)
), exposed AS (
    SELECT
        po_id, supplier_id, country, hs_code, promised_delivery_date, base,
        CASE WHEN promised_delivery_date IS NULL THEN 'undated'
             WHEN promised_delivery_date > DATE '2026-06-30' THEN 'promised'
             ELSE 'overdue' END AS timing,
        coalesce(arg_max(new_rate, valid_from) FILTER (valid_from <= DATE '2026-06-30'), rate)
            AS current_rate,
        if(timing = 'promised',
           max(valid_from) FILTER (valid_from <= promised_delivery_date),
           min(valid_from) FILTER (valid_from > DATE '2026-06-30')) AS change_date
    FROM priced_orders JOIN changes USING (country, hs_code)
    WHERE po_status IN ('Open', 'In Transit')
    GROUP BY po_id, supplier_id, country, hs_code, promised_delivery_date, base, rate
)
SELECT
    po_id, supplier_id, country, hs_code, promised_delivery_date,
    current_rate, new_rate AS arrival_rate, change_date,
    (base * (new_rate - current_rate))::DOUBLE AS duty_change_usd,
    if(new_rate > current_rate, 'expedite', 'hold') AS advice, timing
FROM exposed JOIN changes USING (country, hs_code)
WHERE valid_from = change_date AND new_rate <> current_rate
