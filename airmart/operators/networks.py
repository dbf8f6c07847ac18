"""Infer airfields and fleets from clean positions using connected components."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.functions.numbers import to_hundredths, mean_of_hundredths
from airmart.operators.components import with_component_id
from airmart.operators.skew import salted_join
from airmart.scratch import materialize

CELLS_PER_DEGREE = 100
_GRID_COLUMNS = 360 * CELLS_PER_DEGREE

# (east, north) offsets to four of a cell's eight neighbours. Edges are undirected, so symmetry covers the other four.
_FORWARD_NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))


def discover_airfields(positions: DataFrame) -> DataFrame:
    """Cluster adjacent 0.01-degree grid cells with ground positions. Each cluster is identified by its minimum cell."""
    x, y = col("x"), col("y")
    visits = materialize(
        positions.filter("on_ground")
        .groupBy(
            _wrap_cell_x(F.floor(col("longitude") * CELLS_PER_DEGREE)).alias("x"),
            F.floor(col("latitude") * CELLS_PER_DEGREE).alias("y"),
            "icao24",
        )
        .agg(
            F.count("*").alias("events"),
            F.sum(to_hundredths(col("baro_altitude_m"))).alias("altitude_total"),
        )
        .withColumn("node", _cell_id(x, y))
    )
    cells = visits.select("node", "x", "y").distinct()
    neighbour_ids = F.array(
        *(_cell_id(_wrap_cell_x(x + dx), y + dy) for dx, dy in _FORWARD_NEIGHBOURS)
    )
    candidate_edges = cells.select(
        col("node").alias("a"), F.explode(neighbour_ids).alias("b")
    )
    edges = materialize(
        candidate_edges.join(cells.select(col("node").alias("b")), "b", "left_semi")
    )
    return (
        with_component_id(visits, edges)
        .groupBy("component")
        .agg(
            F.min_by(x, "node").cast("int").alias("cell_x"),
            F.min_by(y, "node").cast("int").alias("cell_y"),
            F.count_distinct("node").alias("cells"),
            F.sum("events").alias("ground_events"),
            F.count_distinct("icao24").alias("aircraft_count"),
            mean_of_hundredths(
                F.sum("altitude_total"), F.sum("events"), rounded=False
            ).alias("avg_altitude_m"),
        )
        .drop("component")
    )


def fleet_groups(positions: DataFrame) -> DataFrame:
    """Assign each aircraft to a likely fleet: the connected component of aircraft linked by shared callsigns."""
    aircraft_callsigns = materialize(
        positions.select(col("icao24").alias("node"), "callsign").distinct()
    )
    non_null_callsigns = aircraft_callsigns.filter(
        col("callsign").isNotNull()
    ).withColumnRenamed("node", "a")
    # Linking each aircraft to one representative per callsign gives the same components as linking every pair.
    representatives = non_null_callsigns.groupBy("callsign").agg(F.min("a").alias("b"))
    edges = materialize(
        salted_join(non_null_callsigns, representatives, ["callsign"])
        .filter(col("a") != col("b"))
        .select("a", "b")
    )

    members = materialize(with_component_id(aircraft_callsigns, edges))
    fleets = members.groupBy("component").agg(
        F.min("node").alias("fleet_id"),
        F.count_distinct("node").alias("fleet_aircraft"),
        F.count_distinct("callsign").alias("fleet_callsigns"),
    )
    aircraft = members.select(col("node").alias("icao24"), "component").distinct()
    return salted_join(aircraft, fleets, ["component"]).drop("component")


def _wrap_cell_x(x: Column) -> Column:
    """Wrap a grid cell's x index around the antimeridian."""
    return F.pmod(x + _GRID_COLUMNS // 2, F.lit(_GRID_COLUMNS)) - _GRID_COLUMNS // 2


def _cell_id(x: Column, y: Column) -> Column:
    """Encode a grid cell as a numeric ID that sorts by x, then y."""
    return x * _GRID_COLUMNS + y
