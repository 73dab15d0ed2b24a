-- The outcome of each data line, and the typed order where it could be loaded.
-- uses: split_lines, po_csv_header_check
WITH judged AS (
    SELECT
        l.file_name, l.line_no,
        [nullif(l.fields[list_position(h.fields, name)], '') FOR name IN [
            'PO_ID', 'Supplier_ID', 'Product_Category', 'HS_Code', 'PO_Date', 'Quantity',
            'Unit_Cost_USD', 'Incoterm', 'Freight_Mode', 'Promised_Delivery_Date',
            'Actual_Delivery_Date', 'Customs_Clearance_Days', 'Defect_Flag', 'PO_Status']] AS cells,
        CASE
            WHEN NOT c.accepted THEN 'file_rejected'
            WHEN len(l.fields) IS DISTINCT FROM len(h.fields) THEN 'malformed'
            WHEN NOT regexp_full_match(cells[7], '-?\d{1,10}(\.\d{1,2})?')
              OR NOT regexp_full_match(cells[6], '-?\d+')
              OR NOT regexp_full_match(cells[12], '-?\d+')
              OR try_cast(coalesce(cells[6], '0') AS INTEGER) IS NULL
              OR try_cast(coalesce(cells[12], '0') AS INTEGER) IS NULL THEN 'bad_number'
            ELSE 'loaded'
        END AS outcome,
        if(outcome = 'loaded', cells, NULL) AS kept
    FROM split_lines l
    JOIN split_lines h ON h.file_name = l.file_name AND h.is_header
    JOIN po_csv_header_check c ON c.file_name = l.file_name
    WHERE NOT l.is_header AND l.line_text <> ''
)
SELECT
    file_name, line_no, outcome,
    kept[1] AS po_id, kept[2] AS supplier_id, kept[3] AS product_category, kept[4] AS hs_code,
    kept[5] AS po_date, kept[6]::INTEGER AS quantity, kept[7]::DECIMAL(12, 2) AS unit_cost_usd,
    kept[8] AS incoterm, kept[9] AS freight_mode, kept[10] AS promised_delivery_date,
    kept[11] AS actual_delivery_date, kept[12]::INTEGER AS customs_clearance_days,
    kept[13] AS defect_flag, kept[14] AS po_status
FROM judged
