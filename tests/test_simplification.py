"""Test track simplification against the error tolerance and a recursive Douglas-Peucker reference implementation."""

from datetime import timedelta
from itertools import groupby, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from airmart.operators.simplification import simplify_tracks
from tests.support import (
    event,
    great_circle_km,
    make_clean_positions,
    collect_records,
    settings,
)


def split_into_tracks(points: list[dict]) -> list[list[dict]]:
    tracks = []
    sorted_points = sorted(
        points, key=lambda point: (point["icao24"], point["observed_at"])
    )
    for _, aircraft_points in groupby(sorted_points, key=lambda point: point["icao24"]):
        previous_timestamp = None
        for point in aircraft_points:
            if previous_timestamp is None or point[
                "observed_at"
            ] - previous_timestamp > timedelta(seconds=900):
                tracks.append([])
            tracks[-1].append(point)
            previous_timestamp = point["observed_at"]
    return tracks


def compute_interpolation_errors(segment: list[dict]) -> list[float]:
    start, end = segment[0], segment[-1]
    delta_lon = end["longitude"] - start["longitude"]
    delta_lat = end["latitude"] - start["latitude"]
    if abs(delta_lon) > 180:
        delta_lon = (delta_lon + 180) % 360 - 180
    errors = []
    for point in segment[1:-1]:
        fraction = (point["observed_at"] - start["observed_at"]) / (
            end["observed_at"] - start["observed_at"]
        )
        interpolated = (
            start["longitude"] + fraction * delta_lon,
            start["latitude"] + fraction * delta_lat,
        )
        errors.append(
            great_circle_km(*interpolated, point["longitude"], point["latitude"])
        )
    return errors


def count_required_inner_points(segment: list[dict]) -> int:
    errors = compute_interpolation_errors(segment)
    if max(errors, default=0) <= 1:
        return 0
    split_index = errors.index(max(errors)) + 1
    return (
        1
        + count_required_inner_points(segment[: split_index + 1])
        + count_required_inner_points(segment[split_index:])
    )


def assert_valid_simplification(simplified_df, points: list[dict]) -> None:
    rows = collect_records(simplified_df)
    retained_by_key = {(row["icao24"], row["observed_at"]): row for row in rows}
    retained_count = reference_count = 0
    for track in split_into_tracks(points):
        retained_indices = [
            index
            for index, point in enumerate(track)
            if (point["icao24"], point["observed_at"]) in retained_by_key
        ]
        assert (retained_indices[0], retained_indices[-1]) == (0, len(track) - 1)
        for point in (track[index] for index in retained_indices):
            row = retained_by_key[point["icao24"], point["observed_at"]]
            assert (
                row.items()
                <= (point | {"track_start": track[0]["observed_at"]}).items()
            )
        for start, end in pairwise(retained_indices):
            assert (
                max(compute_interpolation_errors(track[start : end + 1]), default=0)
                <= 1 + 1e-9
            )
        retained_count += len(retained_indices)
        reference_count += min(2, len(track)) + count_required_inner_points(track)
    assert len(rows) == retained_count <= 1.25 * reference_count


def test_simplifies_long_tracks_across_chunks_batches_and_antimeridian(spark):
    rng = Random(4)
    events = []
    second = 0
    latitude = 0.0
    delta_lat = 0.0
    for step in range(3000):
        second += 1000 if step % 1100 == 0 else 0.5 if step < 900 else 10
        delta_lat = rng.uniform(-0.01, 0.01) if step % 15 == 0 else delta_lat
        latitude += delta_lat
        events.append(
            event(second, longitude=(350 + step / 100) % 360 - 180, latitude=latitude)
        )
    track_df = make_clean_positions(spark, events)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}):
        assert_valid_simplification(
            simplify_tracks(track_df, points_per_piece=300), collect_records(track_df)
        )


@pytest.mark.parametrize(
    ("departure", "kept"), [(100_000, [0, 99_999]), (70_000, [0, 70_000, 99_999])]
)
def test_chunk_boundaries_do_not_retain_extra_points(spark, departure, kept):
    second = F.col("second")
    seconds_df = make_clean_positions(spark, [event()]).withColumn(
        "second", F.explode(F.sequence(F.lit(0), F.lit(99_999)))
    )
    latitude = F.greatest(second - departure, F.lit(0)) / 1000
    track_df = seconds_df.withColumns(
        {"observed_at": F.timestamp_seconds(second), "latitude": latitude}
    )
    assert (
        sorted(
            row["observed_at"].timestamp()
            for row in collect_records(simplify_tracks(track_df))
        )
        == kept
    )
