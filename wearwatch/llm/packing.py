"""Pack tokenized documents into training sequences using first-fit decreasing bin packing."""

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch.functions.arrays import concat_ranges
from wearwatch.llm.byte_pairs import CHUNK_BYTES, BytePairModel
from wearwatch.llm.chunks import chunks
from wearwatch.llm.corpus import shuffle_partitions, select_texts
from wearwatch.llm.groups import assign_hash_groups
from wearwatch.session import broadcast_with_code

_PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class BinCapacityTree:
    """Tournament tree over equal-capacity bins. Each node stores the maximum remaining capacity in its subtree."""

    def __init__(self, n_bins: int, capacity: int):
        self._capacity = capacity
        self._leaves = 2 ** max(n_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def put(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin it fits, in logarithmic time. Return the bin index and offset within it."""
        remaining, node = self._room, 1
        if size > remaining[node]:
            raise ValueError(
                f"a piece of {size} tokens fits no sequence of {self._capacity}"
            )
        while node < self._leaves:
            node = 2 * node + (remaining[2 * node] < size)
        placement = node - self._leaves, self._capacity - remaining[node]
        remaining[node] -= size
        while (node := node // 2) and remaining[node] != (
            child_max := max(remaining[2 * node], remaining[2 * node + 1])
        ):
            remaining[node] = child_max
        return placement


def tokenize_and_split(
    docs: DataFrame,
    model: BytePairModel,
    capacity: int,
    eos_id: int,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split the result every ``capacity`` tokens."""
    broadcast_model = broadcast_with_code(docs.sparkSession, model)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, CHUNK_BYTES):
            encoded = broadcast_model.value.encode(chunk["text"])
            offsets = encoded.offsets.to_numpy().astype(np.int64)
            token_ids = np.insert(
                encoded.values.to_numpy(), offsets[1:], eos_id
            ).astype("<i4", copy=False)
            doc_tokens = np.diff(offsets) + 1
            piece_counts = -(-doc_tokens // capacity)
            doc_indices = np.repeat(np.arange(len(chunk)), piece_counts)
            starts = capacity * concat_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
            ends = np.cumsum(lengths)
            pieces = {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "ids_crc32": np.array(
                    [crc32(piece) for piece in np.split(token_ids, ends[:-1])], np.int64
                ),
                "doc_tokens": doc_tokens[doc_indices],
            }
            if keep_ids:
                pieces["ids"] = pa.ListArray.from_arrays(
                    np.append(0, ends).astype(np.int32), token_ids
                )
            yield pa.record_batch(pieces)

    return select_texts(docs).mapInArrow(
        tokenize_batches,
        f"{_PIECE_SCHEMA}, ids array<int>" if keep_ids else _PIECE_SCHEMA,
    )


def pack_documents(
    docs: DataFrame,
    model: BytePairModel,
    capacity: int = 1024,
    eos_id: int = 0,
    pieces_per_group: int = 8192,
    seed: int = 0,
    keep_ids: bool = True,
) -> DataFrame:
    """Assign every token of every document to exactly one sequence of at most ``capacity`` tokens.

    Only documents longer than a sequence are split. Pieces are hashed into groups of about ``pieces_per_group``, and
    each group is packed independently: longest piece first, into the first sequence with enough remaining capacity.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``ids_crc32`` (checksum
    of its token IDs as little-endian int32), ``doc_tokens``, ``ids``, ``sequence_id`` (unique but not consecutive) and
    ``offset``. Packing uses only a few bytes of metadata per piece. Token IDs are joined back afterwards if
    ``keep_ids`` is set.

    Null or empty text yields one piece containing only the EOS token. Ties in length are broken by ``doc_id`` and
    ``start``. Duplicate rows are each packed separately.
    """
    pieces = tokenize_and_split(docs, model, capacity, eos_id, keep_ids)
    key_cols = ["doc_id", "start", "ids_crc32"]

    def first_fit_decreasing(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [("length", "descending"), *((name, "ascending") for name in key_cols)]
        )
        bins = BinCapacityTree(len(group), capacity)
        bin_indices, offsets = np.array(
            [bins.put(length) for length in group["length"].to_pylist()], np.int64
        ).T
        sequence_ids = (group["group"].to_numpy() << 32) + bin_indices
        return (
            group.drop_columns("group")
            .append_column("sequence_id", [sequence_ids])
            .append_column("offset", [offsets])
        )

    bucketed = assign_hash_groups(pieces, key_cols, pieces_per_group, seed)
    groups = (
        bucketed.drop("ids")
        .repartition(shuffle_partitions(docs.sparkSession), "group")
        .groupBy("group")
    )
    placements = groups.applyInArrow(
        first_fit_decreasing,
        f"{_PIECE_SCHEMA}, serial long, sequence_id long, offset long",
    )
    if keep_ids:
        placements = bucketed.select("serial", "ids").join(
            placements.hint("shuffle_hash"), "serial"
        )
    return placements.select(*pieces.columns, "sequence_id", "offset")


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into training sequences.

    Returns ``sequence_id``, ``n_tokens``, ``ids``, and the pieces' ``doc_ids`` and ``offsets`` for attention masks.
    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"),
    )
    padding_sql = f"array_repeat({pad_id}, if(bit_count(n_tokens) = 1, 0, int({capacity} - n_tokens)))"
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        f"concat(flatten(pieces.ids), {padding_sql}) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )
