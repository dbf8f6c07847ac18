WITH RECURSIVE uses AS (SELECT DISTINCT icao24, callsign FROM $clean_positions), links AS (
    SELECT DISTINCT a.icao24 AS one, b.icao24 AS other FROM uses AS a JOIN uses AS b USING (callsign)
), reached(icao24, other) AS (
    SELECT icao24, icao24 FROM uses
    UNION
    SELECT icao24, links.other FROM reached JOIN links ON links.one = reached.other
), members AS (SELECT icao24, min(other) AS fleet_id FROM reached GROUP BY icao24)
SELECT *
FROM members
JOIN (
    SELECT fleet_id, count(DISTINCT icao24) AS fleet_aircraft, count(DISTINCT callsign) AS fleet_callsigns
    FROM members JOIN uses USING (icao24)
    GROUP BY fleet_id
) USING (fleet_id)
