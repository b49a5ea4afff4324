"""Conversions between the Arrow batches that a task receives and NumPy arrays."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wearwatch.schema import FEATURES

_VECTOR_TYPE = pa.binary(4 * len(FEATURES))


def to_matrix(
    batch: pa.RecordBatch | pa.Table, column_names: Sequence[str]
) -> np.ndarray:
    """Convert numeric columns to an array of shape (column, row), mapping null to NaN."""
    return np.stack(
        [batch[name].to_numpy(zero_copy_only=False) for name in column_names]
    )


def append_matrix(
    batch: pa.RecordBatch, column_names: Sequence[str], matrix: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Append an array of shape (column, row) to a batch as new columns, mapping NaN to null."""
    columns = (pa.array(column, from_pandas=True) for column in matrix)
    return pa.record_batch(
        [*batch.columns, *columns], [*batch.schema.names, *column_names]
    )


def pack_vectors(features: np.ndarray) -> pa.Array:
    """Pack a (row, feature) array into one binary float32 vector per row, which is cheap to transfer and store."""
    buffer = pa.py_buffer(np.ascontiguousarray(features, np.float32).ravel())
    return pa.Array.from_buffers(_VECTOR_TYPE, len(features), [None, buffer]).cast(
        pa.binary()
    )


def get_feature_columns(column_names: Sequence[str]) -> tuple[str, ...]:
    """Return the feature column names: the packed ``features`` column if present, else the 36 individual columns."""
    return ("features",) if "features" in column_names else FEATURES


def to_feature_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Convert packed or unpacked features to a float32 array of shape (row, feature), mapping null to NaN."""
    if "features" not in batch.column_names:
        return np.ascontiguousarray(to_matrix(batch, FEATURES).T, np.float32)
    vectors = batch["features"].cast(_VECTOR_TYPE)
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    values = np.frombuffer(
        vectors.buffers()[1] or b"",
        np.float32,
        (vectors.offset + len(vectors)) * len(FEATURES),
    )
    return values.reshape(-1, len(FEATURES))[vectors.offset :]


def assign_group_ids(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Assign a zero-based group ID to each run of consecutive rows with equal, non-null keys."""
    key_changes = [
        pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(zero_copy_only=False)
        for key in keys
    ]
    return np.concatenate([[0], np.cumsum(np.any(key_changes, axis=0))])


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch a partition sorted by ``keys`` so that no group spans two batches. Groups must be bounded in size."""
    buffered = []
    for batch in filter(len, batches):
        group_ids = assign_group_ids(batch, keys)
        last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
        if last_group_start or (
            buffered and any(buffered[0][key][0] != batch[key][0] for key in keys)
        ):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each (start, size) pair."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
