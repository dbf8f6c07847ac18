-- The clean rows of `state_events`, each with the `batch_date` on which it landed.
SELECT batch_date, batch.*
FROM (SELECT DISTINCT landed_at::DATE AS batch_date FROM $part_landed),
    LATERAL (
        WITH raw AS (SELECT * FROM $part_landed WHERE landed_at::DATE = batch_date) SELECT * FROM $part_clean
    ) AS batch
