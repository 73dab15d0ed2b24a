-- Costs more than six median absolute deviations from the product's median.
-- uses: po_clean
WITH centred AS (
    SELECT *, median(unit_cost_usd::DECIMAL(18, 4)) OVER (PARTITION BY hs_code) AS centre
    FROM po_clean
    WHERE hs_code IS NOT NULL AND unit_cost_usd IS NOT NULL
), measured AS (
    SELECT *, median(abs(unit_cost_usd - centre)) OVER (PARTITION BY hs_code) AS spread FROM centred
)
SELECT
    po_id, supplier_id, hs_code, unit_cost_usd,
    centre::DOUBLE AS median_cost,
    spread::DOUBLE AS median_abs_deviation,
    if(unit_cost_usd > centre, 'high', 'low') AS direction
FROM measured
WHERE spread > 0 AND abs(unit_cost_usd - centre) > 6 * spread
