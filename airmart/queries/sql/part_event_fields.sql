-- The event fields and their JSON types.
SELECT * FROM (VALUES
    ('observed_at', 'string'), ('icao24', 'string'), ('callsign', 'string'), ('origin_country', 'string'),
    ('longitude', 'number'), ('latitude', 'number'), ('baro_altitude', 'number'), ('velocity', 'number'),
    ('true_track', 'number'), ('vertical_rate', 'number'), ('on_ground', 'boolean'), ('source', 'string')
) AS fields(field_name, expected_type)
