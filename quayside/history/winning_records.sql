-- The record written last for each run and supplier, with the run's position among all runs.
SELECT *, dense_rank() OVER (ORDER BY run_no) AS run_position
FROM scorecard_history
QUALIFY entry_no = max(entry_no) OVER (PARTITION BY run_no, supplier_id)
