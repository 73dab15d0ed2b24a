-- The enriched orders as a dashboard reads them from CSV.
-- uses: po_enriched
SELECT
    coalesce(COLUMNS('^(po_id|supplier_id|product_category|hs_code|po_date)$')::VARCHAR, ''),
    quantity, unit_cost_usd,
    coalesce(COLUMNS('incoterm|freight_mode|delivery_date')::VARCHAR, ''),
    customs_clearance_days,
    coalesce(COLUMNS('defect_flag|po_status'), ''),
    1 AS is_first_occurrence,
    lead_time_days, on_time_flag,
    coalesce(COLUMNS('country|region'), ''),
    base_effective_rate, base_spend_usd, landed_cost_per_unit, landed_spend_usd, tariff_dollars,
    coalesce(strftime(po_date, '%Y-%m'), '') AS po_year_month
FROM po_enriched
