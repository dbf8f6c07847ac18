"""Working on Arrow batches inside a task, in pieces of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2 * 2**20


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into consecutive runs that weigh less than `limit` plus their last element."""
    run = (np.cumsum(weights) - weights) // limit
    return (slice(start, stop) for start, stop in pairwise(group_offsets(run).tolist()))


def split_by_bytes(values: pa.Array) -> Iterator[slice]:
    """Cut strings or binaries into runs of about `SLICE_BYTES`. A longer value stays whole."""
    return split_by_weight(
        pc.binary_length(values).fill_null(0).to_numpy(), SLICE_BYTES
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about `SLICE_BYTES` in the given column."""
    return (batch[run] for batch in batches for run in split_by_bytes(batch[column]))


def map_slices(
    values: Column,
    result_type: str,
    start_task: Callable[[], Callable[[pa.Array], pa.Array]],
) -> Column:
    """Map a string or binary column slice by slice, with the function that `start_task` makes once in each task."""

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = start_task()
        for array in arrays:
            for run in split_by_bytes(array):
                yield function(array[run])

    # Otherwise the optimizer would repeat the work in every filter on the result.
    return F.arrow_udf(apply, result_type).asNondeterministic()(values)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by numeric `keys` anew, so that all rows of a key are in the same batch."""
    pending = []
    for batch in batches:
        last_group = int(group_offsets_by_columns(batch, keys)[-2]) if len(batch) else 0
        if last_group:
            yield pa.concat_batches([*pending, batch[:last_group]])
            pending = []
        pending.append(batch[last_group:])
    if any(map(len, pending)):
        yield pa.concat_batches(pending)


def group_offsets_by_columns(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """`group_bounds` of the named numeric columns."""
    return group_offsets(*(batch[key].to_numpy() for key in keys))


def group_offsets(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, followed by where the last one ends."""
    is_bound = np.ones(len(keys[0]) + 1, bool)
    is_bound[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_bound)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where consecutive pieces of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of the piece that it lies in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All the ranges `start, ..., start + length - 1`, one after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bounds of strings or binaries, and the bytes that they delimit. Null is empty."""
    _, offsets, data = (filled := values.cast(pa.binary()).fill_null(b"")).buffers()
    bounds = np.frombuffer(
        offsets, np.int32, len(filled) + 1, 4 * filled.offset
    ).astype(np.int64)
    return (
        bounds - bounds[0],
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
    )


def from_bytes(bounds: np.ndarray, data: np.ndarray) -> pa.Array:
    """The binaries that `bounds` delimit among the elements of `data`."""
    offsets = pa.array(bounds * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )
