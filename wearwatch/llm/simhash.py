"""SimHash near-duplicate detection: documents match when their 64-bit fingerprints are within a Hamming radius.

Distinct fingerprints are compared exactly, one tile pair at a time, using XOR and popcount. A tile holds fingerprints
with the same popcount, and tile pairs whose popcounts differ by more than the radius are pruned. To keep the work
linear, tiles are built within candidate buckets (pools), chosen so that matching fingerprints always share a pool.
"""

from collections.abc import Iterator
from itertools import batched, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from wearwatch.llm.chunks import map_texts
from wearwatch.llm.components import connected_components, relabel, contract_to_stars
from wearwatch.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SQL,
    pack_keyed_rows,
    shuffle_partitions,
    stored,
    select_texts,
)
from wearwatch.operators.skew import Lookup

_SEED = 42
_SHINGLES_PER_BATCH = 2**16 - 1
_MAX_BUFFERED_EDGES = 2**20
_MAX_BLOCKS = 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as a signed long. A bit is set if it is set in over half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for hashes in batched(
        map(xxh64_digest, shingles, repeat(_SEED)), _SHINGLES_PER_BATCH
    ):
        bit_counts += (
            np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hashes)
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles), signed=True)


def build_bucket_masks(radius: int, num_pools: int) -> list[int]:
    """Build bit masks such that any two fingerprints within the radius are equal under at least one mask.

    Bits are assigned to blocks round-robin. At most ``radius`` blocks can differ, so each mask excludes one combination
    of that many blocks. More blocks give wider masks; the smallest block count that distinguishes the pools is used.
    """
    if radius >= _MAX_BLOCKS:
        return [0]
    valid_counts = (
        count
        for count in range(radius + 1, _MAX_BLOCKS)
        if 2 ** (64 // count * (count - radius)) >= 4 * num_pools
    )
    num_blocks = next(valid_counts, _MAX_BLOCKS)
    blocks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    return [
        int.from_bytes(sum(selected).to_bytes(8), signed=True)
        for selected in combinations(blocks, num_blocks - radius)
    ]


def _build_tile_pairs(
    fingerprints: DataFrame, radius: int, pool_size: int, tile_size: int
) -> DataFrame:
    """Return the fingerprint arrays ``lower`` and ``upper`` for each tile pair in a pool that may contain a match."""
    num_pools = max(-(-fingerprints.count() // pool_size), 1)
    masks = enumerate(build_bucket_masks(radius, num_pools))
    pool_ids_sql = ", ".join(
        f"{idx * num_pools}L + pmod(xxhash64(bits & {mask}L), {num_pools})"
        for idx, mask in masks
    )
    members = fingerprints.selectExpr(
        "bits", "bit_count(bits) AS ones", f"explode(array({pool_ids_sql})) AS pool"
    )
    slice_counts = members.groupBy("pool", "ones").agg(
        F.expr(f"ceil(count(*) / {tile_size}) AS slices")
    )
    slice_counts = Lookup(stored(slice_counts), ["pool", "ones"])
    salted = slice_counts.join(members, "inner").selectExpr(
        "bits", "pool", "ones", "pmod(xxhash64(bits), slices) AS slice"
    )
    tiles = stored(
        salted.groupBy("pool", "ones", "slice").agg(
            F.collect_list("bits").alias("bits")
        )
    )
    tile_keys = tiles.select("pool", "ones", "slice")
    probe_keys = tile_keys.selectExpr(
        "*", f"explode(sequence(ones, ones + {radius})) AS upper_ones"
    )
    pairs = probe_keys.join(
        tile_keys.toDF("pool", "upper_ones", "upper_slice"), ["pool", "upper_ones"]
    )
    pairs = pairs.where("ones < upper_ones OR slice <= upper_slice")
    pairs = pairs.join(
        tiles.withColumnRenamed("bits", "lower"), ["pool", "ones", "slice"]
    )
    pairs = pairs.join(
        tiles.toDF("pool", "upper_ones", "upper_slice", "upper"),
        ["pool", "upper_ones", "upper_slice"],
    )
    num_partitions = shuffle_partitions(fingerprints.sparkSession)
    return pairs.repartition(
        num_partitions, "pool", "ones", "slice", "upper_ones", "upper_slice"
    ).select("lower", "upper")


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, pool_size: int = 8192, tile_size: int = 512
) -> DataFrame:
    """Return edges (``a``, ``b``) over distinct ``bits`` with the same connectivity as all pairs within the radius.

    A skewed pool is split into more tiles, whose pairs are distributed across all tasks. Each task reduces its matches
    to a spanning forest, so a large cluster of near-duplicates produces about one edge per member per task.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_buffer, buffer_size = [], 0

        def contract_edges() -> pa.RecordBatch:
            return pa.record_batch(
                list(contract_to_stars(*map(np.concatenate, zip(*edge_buffer)))),
                ["a", "b"],
            )

        for batch in batches:
            for lower, upper in zip(
                *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
            ):
                distances = np.bitwise_count(
                    lower.view(np.uint64)[:, None] ^ upper.view(np.uint64)
                )
                lower_idx, upper_idx = np.divmod(
                    np.flatnonzero(distances <= radius), len(upper)
                )
                is_distinct = lower[lower_idx] != upper[upper_idx]
                edge_buffer.append(
                    (lower[lower_idx[is_distinct]], upper[upper_idx[is_distinct]])
                )
                if (
                    buffer_size := buffer_size + 1 + len(lower_idx)
                ) > _MAX_BUFFERED_EDGES:
                    yield contract_edges()
                    edge_buffer, buffer_size = [], 0
        if edge_buffer:
            yield contract_edges()

    return _build_tile_pairs(fingerprints, radius, pool_size, tile_size).mapInArrow(
        compare_tiles, "a long, b long"
    )


def _compute_components(
    docs: DataFrame, shingle_words: int, radius: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's fingerprint (``bits``), each fingerprint's ``label``, and each label's ``first`` row."""

    def compute_fingerprints(chunk: pa.Array) -> dict:
        return {
            "bits": [
                fingerprint(text, shingle_words)
                for text in chunk.cast(pa.large_binary()).to_pylist()
            ]
        }

    rows = stored(
        map_texts(select_texts(docs, *ROW_KEY_SQL), compute_fingerprints, "bits long")
    )
    first_row = F.expr(
        "min(struct(doc_id IS NULL AS is_nameless, key_id, key_hash)) AS first"
    )
    fingerprints = stored(rows.groupBy("bits").agg(first_row))
    labels = connected_components(find_near_duplicate_edges(fingerprints, radius))
    labelled = stored(
        relabel(fingerprints.withColumn("label", F.col("bits")), "label", labels)
    )
    return (
        rows,
        labelled.select("bits", "label"),
        stored(labelled.groupBy("label").agg(F.min("first").alias("first"))),
    )


def simhash_components(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return ``doc_id``, a hex ``fingerprint`` and ``component_id``, the smallest ID in the connected component.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than a shingle counts as one
    shingle. A null or blank text has fingerprint zero and is matched normally. Null IDs are ignored, so
    ``component_id`` is null only if all IDs in the component are. No matches are missed, and text is never shuffled.
    """
    rows, labels, representatives = _compute_components(docs, shingle_words, radius)
    component_ids = labels.join(representatives, "label").selectExpr(
        "bits", "if(first.is_nameless, NULL, first.key_id) AS component_id"
    )
    fingerprint_sql = "lower(lpad(hex(bits), 16, '0')) AS fingerprint"
    return rows.join(component_ids, "bits").selectExpr(
        "doc_id", fingerprint_sql, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one row per component from ``simhash_components``, preserving all columns.

    The row with the smallest ID is kept. Null IDs sort last, and ties are broken by row hash.
    """
    *_, representatives = _compute_components(docs, shingle_words, radius)
    # Spark also applies this window limit before the shuffle, so heavily duplicated rows do not cause skew.
    dedup_window = Window.partitionBy(*ROW_KEY).orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    deduplicated = (
        pack_keyed_rows(docs)
        .withColumn("repeat", F.row_number().over(dedup_window))
        .where("repeat = 1")
    )
    return deduplicated.join(
        representatives.select("first.*"), ROW_KEY, "left_semi"
    ).select("row.*")
