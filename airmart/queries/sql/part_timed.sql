-- The rows of `raw` with their `faults` and, if their time names one, their `instant`.
SELECT *,
    try_cast(IF(regexp_matches(observed_at, ':.*[Z+-]'), observed_at, observed_at || 'Z') AS TIMESTAMPTZ)
        AT TIME ZONE 'UTC' AS instant
FROM $part_judged
