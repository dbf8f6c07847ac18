-- The valid rows of `raw` with all their columns, and with `aircraft` and `instant` as in the clean table.
SELECT *, lower(trim(icao24)) AS aircraft FROM $part_timed WHERE len(faults) = 0
