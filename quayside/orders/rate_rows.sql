-- The first listed tariff row of each origin and code.
SELECT * FROM tariff_reference
WHERE country IS NOT NULL AND hs_code IS NOT NULL
QUALIFY row_seq = min(row_seq) OVER (PARTITION BY country, hs_code)
