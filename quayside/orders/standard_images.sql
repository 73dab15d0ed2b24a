-- Every order image, from the export or the change feed, with its text and dates cleaned.
WITH images AS (
    SELECT * FROM purchase_orders UNION ALL BY NAME SELECT DISTINCT * FROM po_updates
), stripped AS (
    SELECT
        * EXCLUDE (product_category, incoterm, freight_mode, defect_flag, po_status,
                   po_date, promised_delivery_date, actual_delivery_date),
        regexp_replace(
            COLUMNS('category|incoterm|mode|flag|status|_date$'),
            '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g')
    FROM images
), typed AS (
    SELECT
        * EXCLUDE (incoterm, defect_flag, freight_mode, po_status,
                   po_date, promised_delivery_date, actual_delivery_date),
        upper(COLUMNS('incoterm|defect_flag')),
        array_to_string(list_transform(
            regexp_extract_all(COLUMNS('freight_mode|po_status'), '\p{L}+|\P{L}+'),
            lambda run: upper(run[1]) || lower(run[2:])), ''),
        try_cast(regexp_extract(
            regexp_replace(COLUMNS('_date$'), '^0000', 'none'), '^\d{4}-\d{2}-\d{2}$') AS DATE)
    FROM stripped
)
SELECT
    *,
    coalesce(actual_delivery_date - po_date, 0)::INTEGER AS lead_time_days,
    CASE WHEN po_status = 'Delivered'
         THEN coalesce(actual_delivery_date <= promised_delivery_date, false)::INTEGER
    END AS on_time_flag
FROM typed
