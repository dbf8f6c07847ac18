-- The run summary of `raw` with the verdict of the gates, which a correct build fails only without clean rows.
SELECT *, IF(clean_events > 0, 'PASS', 'FAIL') AS status FROM $part_summary
