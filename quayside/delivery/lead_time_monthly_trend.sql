-- Mean lead time per supplier and order month, with earlier months.
-- uses: deliveries
WITH months AS (
    SELECT supplier_id, last_day(po_date) AS month_end, count(*) AS n, sum(lead_time_days) AS waited
    FROM deliveries WHERE po_date IS NOT NULL GROUP BY ALL
), recent AS (
    SELECT c.*, date_diff('month', p.month_end, c.month_end) AS age,
        p.n AS p_n, p.waited AS p_waited
    FROM months c JOIN months p USING (supplier_id)
    WHERE age BETWEEN 0 AND 2
)
SELECT
    supplier_id, supplier_name, strftime(month_end, '%Y-%m') AS po_year_month,
    n AS delivered_pos,
    waited / n AS avg_lead_time_days,
    max(p_waited / p_n) FILTER (age = 1) AS prior_month_avg_days,
    sum(p_waited) / sum(p_n) AS trailing_3m_avg_days
FROM recent JOIN supplier_master USING (supplier_id)
GROUP BY ALL
