-- Each scenario as terms of one formula:
-- a foreign rate E becomes greatest(kept * E + added, lowest).
SELECT
    *,
    if(adjustment_type = 'Absolute' AND adjustment_value IS NOT NULL, 0, 1) AS kept,
    coalesce(if(adjustment_type IN ('Additive', 'Absolute'), adjustment_value, 0), 0) AS added,
    if(adjustment_type = 'Additive' AND adjustment_value IS NOT NULL, 0, NULL) AS lowest
FROM tariff_scenarios
