-- Defects and customs time by origin.
-- uses: deliveries
SELECT
    country,
    count(*) AS delivered_pos,
    count(*) FILTER (defect_flag = 'Y') AS defect_pos,
    defect_pos / delivered_pos AS defect_rate,
    avg(customs_clearance_days) AS avg_customs_days
FROM deliveries
GROUP BY country
