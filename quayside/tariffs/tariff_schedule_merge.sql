-- The dated schedule of each origin and code.
-- uses: rate_rows
WITH entries AS (
    SELECT country, hs_code, effective_date AS valid_from, base_effective_rate, revision_id
    FROM tariff_revisions
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY country, hs_code, effective_date ORDER BY published_at DESC, revision_id DESC
    ) = 1
    UNION ALL BY NAME
    SELECT country, hs_code, base_effective_rate
    FROM rate_rows WHERE base_effective_rate IS NOT NULL
), changes AS (
    SELECT * FROM entries
    QUALIFY base_effective_rate IS DISTINCT FROM
        lag(base_effective_rate)
            OVER (PARTITION BY country, hs_code ORDER BY valid_from NULLS FIRST)
)
SELECT
    country, hs_code, (row_number() OVER by_date)::INTEGER AS version_no,
    valid_from, lead(valid_from) OVER by_date AS valid_to, base_effective_rate, revision_id
FROM changes
WINDOW by_date AS (PARTITION BY country, hs_code ORDER BY valid_from NULLS FIRST)
