-- Orders submitted more than once, and where their submissions differ.
WITH repeats AS (
    SELECT * EXCLUDE (entered_at) FROM purchase_orders
    QUALIFY count(*) OVER (PARTITION BY po_id) > 1
), contents AS (
    SELECT DISTINCT COLUMNS(* EXCLUDE (row_seq))::VARCHAR FROM repeats
), differences AS (
    SELECT po_id, name
    FROM contents UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (po_id))))
    GROUP BY po_id, name
    HAVING count(DISTINCT [cell]) > 1
)
SELECT
    po_id,
    count(*) AS occurrences,
    min(row_seq) AS first_row_seq,
    max(row_seq) AS last_row_seq,
    (SELECT count(*) FROM contents c WHERE c.po_id = r.po_id) AS versions,
    (SELECT coalesce(string_agg(name, ',' ORDER BY name), '') FROM differences d
     WHERE d.po_id = r.po_id) AS differing_columns,
    coalesce(min(row_seq) FILTER (unit_cost_usd IS NOT NULL) > min(row_seq), false)
        AS cost_only_in_repeat
FROM repeats r
GROUP BY po_id
