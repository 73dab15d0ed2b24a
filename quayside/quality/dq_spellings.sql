-- Every raw spelling with its cleaned form.
-- uses: standard_images
WITH cells AS (
    SELECT
        unnest(['incoterm', 'freight_mode', 'product_category']) AS column_name,
        unnest([r.incoterm, r.freight_mode, r.product_category]) AS raw_value,
        unnest([c.incoterm, c.freight_mode, c.product_category]) AS cleaned_value
    FROM purchase_orders r JOIN standard_images c USING (row_seq)
)
SELECT *, count(*) AS row_count FROM cells GROUP BY ALL
