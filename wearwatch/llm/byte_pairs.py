"""Byte-level BPE encoding and decoding.

Each chunk of texts is pre-tokenized into pieces, and each distinct piece is encoded once. Pieces are bucketed by length
into the rows of a padded matrix. In each iteration, every row merges its leftmost lowest-ranked pair, the matrix
shrinks by one column, and only the two pairs adjacent to each merge are looked up again in a hash table.
"""

import heapq
from collections.abc import Iterator, Mapping, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wearwatch.functions.arrays import concat_ranges
from wearwatch.llm.chunks import (
    MARK,
    OTHER,
    SPACE,
    CodePointBuffer,
    unflatten_strings,
    build_character_classes,
    flatten_strings,
    map_texts,
    sizes_to_offsets,
)
from wearwatch.llm.corpus import select_texts
from wearwatch.session import broadcast_with_code

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Large chunks are more efficient because the fraction of distinct pieces decreases with chunk size.
CHUNK_BYTES = 4 * 2**20

_MATRIX_WIDTHS = np.array([4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256])
_MATRIX_CELLS = 2**17
_NO_MERGE = np.iinfo(np.int32).max
_PAD = -1
_DECODED_ROWS = 256


class PairRanks:
    """An open-addressing hash table that maps token id pairs to merge ranks, with vectorized lookups."""

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray):
        self._bits = max(4 * len(ranks), 2).bit_length()
        self._keys = np.zeros(2**self._bits, np.int64)
        self._ranks = np.full(2**self._bits, _NO_MERGE, np.int32)
        keys, slots = self._hash(left, right)
        for key, slot, rank in zip(keys.tolist(), slots.tolist(), ranks.tolist()):
            while self._ranks[slot] != _NO_MERGE:
                slot = (slot + 1) % len(self._keys)
            self._keys[slot], self._ranks[slot] = key, rank

    def _hash(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = ((left.astype(np.int64) << 32) + right).ravel()
        return keys, (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or ``_NO_MERGE`` (greater than any rank) if it has no merge rule."""
        keys, slots = self._hash(left, right)
        ranks = self._ranks[slots]
        collisions = np.flatnonzero((ranks != _NO_MERGE) & (self._keys[slots] != keys))
        while len(collisions):
            slots[collisions] = next_slots = (slots[collisions] + 1) % len(self._keys)
            ranks[collisions] = self._ranks[next_slots]
            collisions = collisions[
                (self._ranks[next_slots] != _NO_MERGE)
                & (self._keys[next_slots] != keys[collisions])
            ]
        return ranks.reshape(left.shape)


class BytePairModel:
    """A BPE tokenizer built from a vocabulary and (left id, right id, rank, merged id) merge rules.

    With ``whole_pieces``, a piece found in the vocabulary is encoded as that token even if no merges produce it.
    """

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[int, int, int, int]],
        whole_pieces: bool,
    ):
        left, right, ranks, merged_ids = np.array(merges, np.int32).reshape(-1, 4).T
        self._pairs = PairRanks(left, right, ranks)
        self._merged = np.zeros(ranks.max(initial=0) + 1, np.int32)
        self._merged[ranks] = merged_ids
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        tokens = {token_id: token for token, token_id in ids.items()}
        self._tokens = pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
            pa.large_binary(),
        )
        self._whole_pieces = whole_pieces
        self._classes = build_character_classes()
        self._classes[self._classes == MARK] = OTHER

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        characters = CodePointBuffer(texts)
        pieces, text_offsets = characters.cut(self._piece_starts(characters))
        pieces = pieces.dictionary_encode()
        encoded = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(text_offsets), encoded.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes. Null lists, null ids and unknown ids decode to empty bytes."""
        flat_ids = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(
                pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
            ),
            flat_ids,
            None,
        )
        data, offsets = flatten_strings(self._tokens.take(valid_ids).fill_null(b""))
        return unflatten_strings(
            data,
            offsets[
                sizes_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
            ],
        )

    def _piece_starts(self, characters: CodePointBuffer) -> np.ndarray:
        """Return a mask of where ``SPLIT_PATTERN`` matches start, computed from each character's neighbours."""
        code_points = characters.points
        is_boundary = characters.is_text_edge
        char_classes = self._classes[code_points]
        is_space = char_classes == SPACE
        is_start = is_boundary.copy()
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
        # The last whitespace before non-whitespace starts a piece. If it is a space, the piece includes what follows.
        is_last_space = is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
        is_start[:-2] |= is_last_space
        is_start[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
        apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        return is_start[:-1]

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces by overwriting their byte ids with token ids in one flat array, then dropping the padding."""
        data, offsets = flatten_strings(pieces)
        ids = self._byte_ids[data]
        starts = offsets[:-1]
        sizes = np.diff(offsets)
        buckets = np.searchsorted(_MATRIX_WIDTHS, sizes)
        if self._whole_pieces:
            vocab_ids = pc.index_in(pieces, self._tokens).fill_null(_PAD).to_numpy()
            in_vocab = np.flatnonzero(vocab_ids != _PAD)
            ids[concat_ranges(starts[in_vocab], sizes[in_vocab])] = _PAD
            ids[starts[in_vocab]], buckets[in_vocab] = vocab_ids[in_vocab], -1
        for bucket, width in enumerate(_MATRIX_WIDTHS):
            piece_indices = np.flatnonzero(buckets == bucket)
            for batch_start in range(0, len(piece_indices), _MATRIX_CELLS // width):
                rows = piece_indices[batch_start : batch_start + _MATRIX_CELLS // width]
                positions = concat_ranges(starts[rows], sizes[rows])
                is_used = np.arange(width) < sizes[rows, None]
                matrix = np.full(is_used.shape, _PAD, np.int32)
                matrix[is_used] = ids[positions]
                ids[positions] = self._merge_rows(matrix)[is_used]
        for piece_idx in np.flatnonzero(buckets == len(_MATRIX_WIDTHS)):
            self._merge_long_piece(ids[offsets[piece_idx] : offsets[piece_idx + 1]])
        is_token = ids != _PAD
        return pa.ListArray.from_arrays(
            sizes_to_offsets(is_token)[offsets].astype(np.int32), ids[is_token]
        )

    def _merge_rows(self, matrix: np.ndarray) -> np.ndarray:
        """Apply BPE merges to each padded row. Rows with no mergeable pair left are dropped from the working matrix."""
        result = np.full_like(matrix, _PAD)
        rows, ids = np.arange(len(matrix)), np.pad(
            matrix, ((0, 0), (1, 1)), constant_values=_PAD
        )
        ranks = self._pairs.find(ids[:, :-1], ids[:, 1:])
        while True:
            pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(rows)), pos]
            is_done = min_rank == _NO_MERGE
            if is_done.any():
                result[rows[is_done], : ids.shape[1] - 2] = ids[is_done, 1:-1]
                active = np.flatnonzero(~is_done)
                rows, ids, ranks, pos, min_rank = (
                    arr.take(active, axis=0)
                    for arr in (rows, ids, ranks, pos, min_rank)
                )
            if not len(rows):
                return result
            is_unshifted = np.arange(ids.shape[1] - 1) <= pos[:, None]
            ids = np.where(is_unshifted, ids[:, :-1], ids[:, 1:])
            ranks = np.where(is_unshifted[:, :-1], ranks[:, :-1], ranks[:, 1:])
            row_indices = np.arange(len(rows))
            merged_ids = self._merged[min_rank]
            ids[row_indices, pos] = merged_ids
            ranks[row_indices, pos - 1] = self._pairs.find(
                ids[row_indices, pos - 1], merged_ids
            )
            ranks[row_indices, pos] = self._pairs.find(
                merged_ids, ids[row_indices, pos + 1]
            )

    def _merge_long_piece(self, piece: np.ndarray) -> None:
        """Apply BPE merges to a long piece in place, using a heap to avoid the matrix method's quadratic time."""

        @cache
        def get_rank(left: int, right: int) -> int:
            return self._pairs.find(np.array([left]), np.array([right])).item()

        ids = [_PAD, *piece.tolist(), _PAD]
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))
        ranks = list(map(get_rank, ids, ids[1:]))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            ids[pos], ids[removed_pos], ranks[removed_pos] = (
                self._merged.item(rank),
                _PAD,
                _NO_MERGE,
            )
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for pair_pos in (prev_pos[pos], pos):
                ranks[pair_pos] = get_rank(ids[pair_pos], ids[next_pos[pair_pos]])
                if ranks[pair_pos] != _NO_MERGE:
                    heapq.heappush(heap, (ranks[pair_pos], pair_pos))
        piece[:] = ids[1:-1]


def encode_documents(
    docs: DataFrame, model: BytePairModel, round_trip: bool = False
) -> DataFrame:
    """Tokenize documents without a shuffle, returning ``doc_id`` and token ``ids``. No special tokens are added.

    Null or empty texts yield no ids. With ``round_trip``, the same pass adds ``decoded``, the ids decoded to bytes.
    """
    broadcast_model = broadcast_with_code(docs.sparkSession, model)

    def encode_chunk(chunk: pa.Array) -> dict:
        ids = broadcast_model.value.encode(chunk)
        return {
            "ids": ids,
            "decoded": broadcast_model.value.decode(ids) if round_trip else None,
        }

    output_ddl = "ids array<int>, decoded binary" if round_trip else "ids array<int>"
    return map_texts(select_texts(docs), encode_chunk, output_ddl, CHUNK_BYTES)


def decode_documents(encoded_df: DataFrame, model: BytePairModel) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and the ``decoded`` bytes. Null and unknown ids are skipped."""
    broadcast_model = broadcast_with_code(encoded_df.sparkSession, model)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _DECODED_ROWS):
                chunk = batch.slice(start, _DECODED_ROWS)
                decoded = broadcast_model.value.decode(chunk["ids"]).cast(pa.binary())
                yield pa.record_batch({"doc_id": chunk["doc_id"], "decoded": decoded})

    typed_df = encoded_df.selectExpr(
        "cast(doc_id AS bigint) AS doc_id", "cast(ids AS array<int>) AS ids"
    )
    return typed_df.mapInArrow(decode_batches, "doc_id long, decoded binary")
