WITH RECURSIVE ground AS (
    SELECT *, (floor(longitude * 100)::INTEGER + 18000) % 36000 - 18000 AS x, floor(latitude * 100)::INTEGER AS y
    FROM $clean_positions
    WHERE on_ground
), cells AS (SELECT DISTINCT x, y FROM ground), touches AS (
    SELECT [a.x, a.y] AS one, [b.x, b.y] AS other
    FROM cells AS a JOIN cells AS b ON b.y BETWEEN a.y - 1 AND a.y + 1 AND abs(a.x - b.x) IN (0, 1, 35999)
), reached(cell, other) AS (
    SELECT * FROM touches
    UNION
    SELECT cell, touches.other FROM reached JOIN touches ON touches.one = reached.other
)
SELECT least_cell[1] AS cell_x, least_cell[2] AS cell_y, count(DISTINCT cell) AS cells, count(*) AS ground_events,
    count(DISTINCT icao24) AS aircraft_count, avg(baro_altitude_m) AS avg_altitude_m
FROM ground JOIN (SELECT cell, min(other) AS least_cell FROM reached GROUP BY cell) ON cell = [x, y]
GROUP BY least_cell
