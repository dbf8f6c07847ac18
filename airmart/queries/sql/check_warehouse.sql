WITH bronze AS (SELECT * FROM state_events), clean AS $clean_positions, rejected AS $rejected_positions
SELECT * FROM $part_gates
