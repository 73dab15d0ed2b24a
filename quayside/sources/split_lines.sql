-- Every line of the order files with its unquoted fields, or null if it is not one CSV record.
WITH marked AS (
    SELECT
        *,
        line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        if(is_header, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) || ',' AS closed
    FROM po_csv_lines
)
SELECT
    file_name, line_no, line_text, is_header,
    CASE WHEN closed <> ',' AND regexp_full_match(closed, '(("([^"]|"")*"|[^",\r\n]*),)+') THEN
        list_transform(
            regexp_extract_all(closed, '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field))
    END AS fields
FROM marked
