-- The absent and surplus header names of each order file.
-- uses: split_lines
WITH files AS (
    SELECT
        file_name,
        coalesce(any_value(fields) FILTER (is_header), []) AS names,
        count(*) FILTER (NOT is_header AND line_text <> '') AS data_lines,
        ['PO_ID', 'Supplier_ID', 'Product_Category', 'HS_Code', 'PO_Date', 'Quantity',
         'Unit_Cost_USD', 'Promised_Delivery_Date', 'Defect_Flag', 'PO_Status'] AS required,
        ['Incoterm', 'Freight_Mode', 'Actual_Delivery_Date', 'Customs_Clearance_Days'] AS optional
    FROM split_lines
    GROUP BY file_name
)
SELECT
    file_name,
    list_has_all(names, required) AS accepted,
    array_to_string(list_sort([n FOR n IN required IF n NOT IN names]), ',') AS missing_required,
    array_to_string(list_sort([n FOR n IN optional IF n NOT IN names]), ',') AS missing_optional,
    array_to_string(
        list_sort([n FOR n IN list_distinct(names) IF n NOT IN required AND n NOT IN optional]), ','
    ) AS extra_columns,
    data_lines
FROM files
