"""Executor-side helpers for splitting Arrow batches of texts into chunks and viewing chunks as NumPy arrays."""

import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Overhead added to each row's text size, so that the row count per chunk is bounded even for very short texts.
_ROW_OVERHEAD_BYTES = 256

OTHER, LETTER, NUMBER, SPACE, MARK = range(5)
_SURROGATES = slice(0xD800, 0xE000)


def chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batch slices, each with at most ``chunk_bytes`` of ``text`` excluding its first row."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD_BYTES,
            dtype=np.int64,
        )
        split_indices = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
        for start, stop in pairwise([0, *split_indices, len(batch)]):
            yield batch[start:stop]


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], dict],
    output_ddl: str,
    chunk_bytes: int = 2**20,
) -> DataFrame:
    """Replace ``text`` with the ``output_ddl`` columns. ``func`` maps an array of texts to a dict of those columns."""
    passthrough_fields = [field for field in df.schema if field.name != "text"]
    output_schema = StructType.fromDDL(output_ddl)
    passthrough_cols = [field.name for field in passthrough_fields]
    arrow_schema = to_arrow_schema(output_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, chunk_bytes):
            outputs = func(chunk["text"])
            arrays = [
                pa.array(outputs[field.name], field.type) for field in arrow_schema
            ]
            yield pa.record_batch(
                [*chunk.select(passthrough_cols).columns, *arrays],
                [*passthrough_cols, *arrow_schema.names],
            )

    return df.mapInArrow(map_batches, StructType([*passthrough_fields, *output_schema]))


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string array and the offsets that delimit each string."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of ``flatten_strings``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. Empty segments sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def build_character_classes() -> np.ndarray:
    """Build the character class table for all Unicode code points. This is slow, so tasks receive it precomputed."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[_SURROGATES] = ord("?")
    chars, _ = CodePointBuffer(
        pa.array([code_points.tobytes().decode("utf-32-le")])
    ).cut(np.ones(len(code_points), bool))
    chars = chars.cast(pa.large_string())
    class_masks = {
        LETTER: pc.utf8_is_alpha(chars),
        NUMBER: pc.utf8_is_numeric(chars),
        SPACE: pc.match_substring_regex(chars, r"[\pZ\t-\r\x85]"),
        MARK: pc.match_substring_regex(chars, r"\pM"),
    }
    return np.select(
        [np.asarray(mask) for mask in class_masks.values()], list(class_masks), OTHER
    ).astype(np.uint8)


class CodePointBuffer:
    """A contiguous buffer of the code points in an array of texts."""

    def __init__(self, texts: pa.Array):
        self._bytes, _ = flatten_strings(texts)
        self.points = np.frombuffer(
            str(self._bytes, "utf-8").encode("utf-32-le"), "<u4"
        )
        self.offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy())
        self.is_text_edge = np.zeros(len(self.points) + 1, bool)
        self.is_text_edge[self.offsets] = True

    def cut(self, is_start: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Split before marked characters and between texts. Return the binary pieces and each text's piece offset."""
        is_start = is_start | self.is_text_edge[:-1]
        is_start_byte = (self._bytes & 0xC0) != 0x80
        is_start_byte[is_start_byte] = is_start
        pieces = unflatten_strings(
            self._bytes, np.append(np.flatnonzero(is_start_byte), len(self._bytes))
        )
        return pieces, np.searchsorted(np.flatnonzero(is_start), self.offsets)
