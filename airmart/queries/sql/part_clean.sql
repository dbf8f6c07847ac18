-- The clean rows of `raw`.
WITH accepted AS (SELECT * FROM $part_judged WHERE len(faults) = 0)
SELECT * FROM $part_converted
