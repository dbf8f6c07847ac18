WITH raw AS $part_landed
SELECT * EXCLUDE (faults), array_to_string(faults, '; ') AS rejection_reason FROM $part_judged WHERE len(faults) > 0
