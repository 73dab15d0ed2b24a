-- The priced orders that have been delivered.
-- uses: priced_orders
SELECT * FROM priced_orders WHERE po_status = 'Delivered'
