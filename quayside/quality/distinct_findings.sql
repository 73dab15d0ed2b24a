-- The inspection log without its repeated rows.
SELECT DISTINCT * FROM quality_defects
