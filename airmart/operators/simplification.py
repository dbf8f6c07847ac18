"""Track simplification with a guaranteed error bound: Douglas-Peucker on the time-synchronised distance."""

from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.functions.conditions import is_true
from airmart.functions.geo import (
    EARTH_RADIUS_KM,
    Place,
    distance_km,
    place,
    wrap_longitude,
)
from airmart.functions.instants import MICROS_PER_SECOND
from airmart.operators.frames import union_by_name
from airmart.operators.points import deduplicate_points
from airmart.operators.sequences import PRECEDING_FRAME, CUMULATIVE_FRAME
from airmart.operators.skew import lookup_join
from airmart.operators.tracks import track_ordering
from airmart.schema import CONTACT_GAP_S
from airmart.scratch import materialize, drop_materialized
from airmart.session import pickle_module_by_value

pickle_module_by_value(__name__)

POINTS_PER_CHUNK = 16_384

_TRACK_KEYS = ["icao24", "track_start"]
_POINT_COLUMNS = ["micros", "longitude", "latitude"]


def simplify_tracks(
    positions: DataFrame,
    tolerance_km: float = 1,
    max_gap_s: int = CONTACT_GAP_S,
    points_per_piece: int = POINTS_PER_CHUNK,
) -> DataFrame:
    """Simplify tracks so that every dropped point is within `tolerance_km` of its time-interpolated position.

    A gap longer than `max_gap_s` starts a new track. An aircraft's points are simplified in chunks of about
    `points_per_piece`, so that no task holds an unbounded track. Segments that span chunk boundaries are then
    simplified again by aggregation, so a point is never kept just because it lies on a boundary.
    """
    track = materialize(
        deduplicate_points(positions, "longitude", "latitude").withColumn(
            "micros", F.unix_micros("observed_at")
        )
    )
    chunk_window = Window.partitionBy("icao24", "piece_no").orderBy("micros")
    is_after_gap = ~is_true(
        col("micros") - F.lag("micros").over(chunk_window)
        <= max_gap_s * MICROS_PER_SECOND
    )
    last_start = F.max(F.when(col("after_silence"), col("micros"))).over(
        chunk_window.rowsBetween(*CUMULATIVE_FRAME)
    )
    is_polyline_start = col("after_silence") | (
        col("place") % (2 * points_per_piece) == 0
    )
    polylines = (
        _assign_chunks(track, max_gap_s, points_per_piece)
        .withColumns(
            {"after_silence": is_after_gap, "place": F.row_number().over(chunk_window)}
        )
        .withColumn("track_start", F.coalesce("carried_start", last_start))
        .sortWithinPartitions("icao24", "piece_no", "micros")
        .select(*_TRACK_KEYS, *_POINT_COLUMNS, is_polyline_start.alias("opens"))
    )
    simplified_schema = polylines.withColumns(
        {"is_end": F.lit(True), "near_end": F.lit(True)}
    ).schema
    simplified = materialize(
        polylines.mapInArrow(
            partial(_simplify_batches, tolerance_km=tolerance_km), simplified_schema
        )
    )
    retained_points = _simplify_chunk_boundaries(
        simplified, track, tolerance_km, max_gap_s
    )
    drop_materialized(track)
    return retained_points.select(
        "icao24",
        F.timestamp_micros("micros").alias("observed_at"),
        F.timestamp_micros("track_start").alias("track_start"),
        "longitude",
        "latitude",
    )


def _simplify_chunk_boundaries(
    simplified: DataFrame, track: DataFrame, tolerance_km: float, max_gap_s: int
) -> DataFrame:
    """Drop polyline endpoints that are not track endpoints, and re-simplify the segments that span them."""
    if simplified.filter(col("opens") & (col("micros") > col("track_start"))).isEmpty():
        return simplified
    asc_window, desc_window = (
        Window.partitionBy(*_TRACK_KEYS).orderBy(order)
        for order in (F.asc("micros"), F.desc("micros"))
    )
    is_boundary = (
        col("is_end")
        & (col("micros") > col("track_start"))
        & F.lead("micros").over(asc_window).isNotNull()
    )
    anchor = F.last(F.when(~col("at_cut"), F.struct(*_POINT_COLUMNS)), ignorenulls=True)
    start, end = (
        anchor.over(window.rowsBetween(*CUMULATIVE_FRAME))
        for window in (asc_window, desc_window)
    )
    near_endpoints = simplified.filter("near_end").withColumn("at_cut", is_boundary)
    anchored_points = materialize(
        near_endpoints.withColumns({"start": start, "end": end})
    )

    def time_bucket(micros_column: str) -> Column:
        return F.floor(col(micros_column) / (max_gap_s * MICROS_PER_SECOND)).alias(
            "period"
        )

    boundary_segments = (
        anchored_points.filter("at_cut").select(*_TRACK_KEYS, "start", "end").distinct()
    )
    bucketed_segments = boundary_segments.withColumn(
        "period",
        F.explode(F.sequence(time_bucket("start.micros"), time_bucket("end.micros"))),
    )
    candidates = track.select("icao24", *_POINT_COLUMNS, time_bucket("micros")).join(
        bucketed_segments, ["icao24", "period"]
    )
    interior_points = candidates.filter(
        (col("micros") > col("start.micros")) & (col("micros") < col("end.micros"))
    )
    retained_dfs = [
        simplified.filter(~col("near_end")),
        anchored_points.filter(~col("at_cut")),
        *_split_segments(interior_points, tolerance_km),
    ]
    return union_by_name(
        df.select(*_TRACK_KEYS, *_POINT_COLUMNS) for df in retained_dfs
    )


def _split_segments(
    interior_points: DataFrame, tolerance_km: float
) -> Iterator[DataFrame]:
    """Run Douglas-Peucker on segments of any length.

    Each iteration yields the maximum-error point between every `start` and `end`, if its error exceeds `tolerance_km`.
    """
    fraction = (col("micros") - col("start.micros")) / (
        col("end.micros") - col("start.micros")
    )
    start = place("start")
    end = place("end")
    segment_keys = [*_TRACK_KEYS, "start", "end"]
    interpolated = Place(
        start.longitude + fraction * wrap_longitude(end.longitude - start.longitude),
        start.latitude + fraction * (end.latitude - start.latitude),
    )
    max_error_point = F.max(
        F.struct(
            distance_km(interpolated, place()).alias("error"),
            F.struct(*_POINT_COLUMNS).alias("peak"),
        )
    )
    is_before_split = col("micros") < col("peak.micros")
    subsegment_bounds = {
        "start": F.when(is_before_split, col("start")).otherwise(col("peak")),
        "end": F.when(is_before_split, col("peak")).otherwise(col("end")),
    }
    interior_points = materialize(interior_points)
    while True:
        max_errors = (
            interior_points.groupBy(*segment_keys)
            .agg(max_error_point.alias("worst"))
            .select(*segment_keys, "worst.*")
        )
        split_points = materialize(max_errors.filter(col("error") > tolerance_km))
        if split_points.isEmpty():
            drop_materialized(interior_points, split_points)
            return
        yield split_points.select(*_TRACK_KEYS, "peak.*")
        remaining = lookup_join(interior_points, split_points, segment_keys).filter(
            col("micros") != col("peak.micros")
        )
        interior_points, previous_points = (
            materialize(
                remaining.withColumns(subsegment_bounds).select(
                    *interior_points.columns
                )
            ),
            interior_points,
        )
        drop_materialized(previous_points)


def _assign_chunks(
    track: DataFrame, max_gap_s: int, points_per_piece: int
) -> DataFrame:
    """Add the chunk number `piece_no` and the track start `carried_start`, both null in an aircraft's first chunk."""
    ordering = track_ordering(track)
    # A slice no wider than `max_gap_s` can't contain a track break, so slice endpoints suffice to find track starts.
    ordering = replace(ordering, slice_width=min(ordering.slice_width, max_gap_s))
    sliced = ordering.sliced(track)
    across_slices = ordering.across_slices
    is_after_gap = ~is_true(
        col("first") - F.lag("last").over(across_slices)
        <= max_gap_s * MICROS_PER_SECOND
    )
    chunk_assignments = (
        sliced.groupBy(*ordering.slice_keys)
        .agg(
            F.min("micros").alias("first"),
            F.max("micros").alias("last"),
            F.count("*").alias("points"),
        )
        .withColumn("start", F.when(is_after_gap, col("first")))
        .select(
            *ordering.slice_keys,
            F.floor(
                F.sum("points").over(across_slices.rowsBetween(*PRECEDING_FRAME))
                / points_per_piece
            ).alias("piece_no"),
            F.max("start")
            .over(across_slices.rowsBetween(*CUMULATIVE_FRAME))
            .alias("carried_start"),
        )
        .filter(col("piece_no") > 0)
    )
    return sliced.join(materialize(chunk_assignments), ordering.slice_keys, "left")


def _simplify_batches(
    batches: Iterator[pa.RecordBatch], tolerance_km: float
) -> Iterator[pa.RecordBatch]:
    """Yield the retained points. `is_end` flags polyline endpoints; `near_end` also flags their retained neighbours."""
    for polylines in _rebatch_by_polyline(batches):
        simplified = polylines.filter(
            _douglas_peucker_mask(
                polylines["opens"].to_numpy(),
                [polylines[name].to_numpy() for name in _POINT_COLUMNS],
                tolerance_km,
            )
        )
        is_polyline_start = simplified["opens"].to_numpy()
        is_endpoint = is_polyline_start | np.roll(is_polyline_start, -1)
        is_near_endpoint = (
            is_endpoint | np.roll(is_endpoint, 1) | np.roll(is_endpoint, -1)
        )
        yield from simplified.append_column("is_end", [is_endpoint]).append_column(
            "near_end", [is_near_endpoint]
        ).to_batches()


def _rebatch_by_polyline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables of complete polylines. A polyline starts where `opens` is true."""
    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        last_start_idx = np.flatnonzero(table["opens"].to_numpy())[-1]
        if last_start_idx:
            yield table.slice(0, last_start_idx)
        pending_batches = table.slice(last_start_idx).to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def _douglas_peucker_mask(
    is_polyline_start: np.ndarray, coordinates: list[np.ndarray], tolerance_km: float
) -> np.ndarray:
    """Return a boolean mask of the points to keep. Splitting is vectorized across all segments of all polylines."""
    keep_mask = is_polyline_start | np.roll(is_polyline_start, -1)
    candidates = np.flatnonzero(~keep_mask)
    # No segment is within tolerance of both an outlier this large and its neighbours, so keep it without splitting.
    keep_mask[candidates] = (
        _interpolation_error_km(coordinates, candidates, candidates - 1, candidates + 1)
        > 2 * tolerance_km
    )

    while (candidates := candidates[~keep_mask[candidates]]).size:
        anchors = np.flatnonzero(keep_mask)
        next_anchor_idx = np.searchsorted(anchors, candidates)
        start = anchors[next_anchor_idx - 1]
        end = anchors[next_anchor_idx]
        error = _interpolation_error_km(coordinates, candidates, start, end)

        _, segment_offsets, segment_ids = np.unique(
            start, return_index=True, return_inverse=True
        )
        max_error = np.maximum.reduceat(error, segment_offsets)[segment_ids]
        needs_split = max_error > tolerance_km
        max_error_idx = np.flatnonzero(needs_split & (error == max_error))
        keep_mask[
            candidates[
                max_error_idx[
                    np.unique(segment_ids[max_error_idx], return_index=True)[1]
                ]
            ]
        ] = True
        candidates = candidates[needs_split]
    return keep_mask


def _interpolation_error_km(
    coordinates: list[np.ndarray], point: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return the haversine distance from each point to its position linearly interpolated between `start` and `end`."""
    micros, longitude, latitude = coordinates
    fraction = (micros[point] - micros[start]) / (micros[end] - micros[start])
    lon_delta = longitude[end] - longitude[start]
    lon_delta -= 360 * np.sign(lon_delta) * (np.abs(lon_delta) > 180)
    lon_error = np.radians(longitude[start] + fraction * lon_delta - longitude[point])
    interpolated_lat = np.radians(
        latitude[start] + fraction * (latitude[end] - latitude[start])
    )
    lat = np.radians(latitude[point])
    haversine = (
        np.sin((interpolated_lat - lat) / 2) ** 2
        + np.cos(lat) * np.cos(interpolated_lat) * np.sin(lon_error / 2) ** 2
    )
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.clip(haversine, 0, 1)))
