-- The four weighted penalties behind each score.
-- uses: supplier_measures
WITH parts AS (
    SELECT
        supplier_id, score,
        unnest(['on_time', 'lead_time_volatility', 'tariff_exposure', 'defect_rate']) AS component,
        100 * unnest([1 - on_time, least(deviation / 20, 1), exposure, defective]) AS penalty,
        unnest([0.30, 0.20, 0.25, 0.25])::DOUBLE AS weight
    FROM supplier_measures
)
SELECT * EXCLUDE (score), penalty * weight AS points, score::DOUBLE AS composite_risk_score
FROM parts
