"""Size-balanced sharding that co-locates identical texts, using Karmarkar-Karp differencing."""

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearwatch.llm.corpus import DOC_ID, TEXT, shuffle_partitions, stored
from wearwatch.llm.groups import assign_hash_groups

_DIGEST_SQL = f"unhex(sha2({TEXT}, 256)) AS digest"
_SLOT_BLOCK_ROWS = 16384

# Number of cells per level that skip bundling. Their smaller items even out the imbalance left by whole bundles.
_SPARE_CELLS = 2


def karmarkar_karp_partition(sizes: np.ndarray, num_parts: int) -> np.ndarray:
    """Return the part index of each item, using the largest differencing method.

    Each item starts as its own partial partition. The two with the largest spread are repeatedly merged, pairing the
    largest part of one with the smallest of the other, until one remains. Ties are broken by input position.
    """
    sums = np.zeros((len(sizes), num_parts), np.int64)
    sums[:, 0] = sizes
    heap = sorted((-size, item) for item, size in enumerate(sizes.tolist()))
    merges = []
    while len(heap) > 1:
        (_, target), (_, source) = heapq.heappop(heap), heapq.heappop(heap)
        combined = sums[target] + sums[source, ::-1]
        order = np.argsort(-combined, kind="stable")
        sums[target] = combined[order]
        merges.append((target, source, order))
        heapq.heappush(heap, (int(sums[target, -1] - sums[target, 0]), target))
    part_ids = np.tile(np.arange(num_parts, dtype=np.int32), (len(sizes), 1))
    for target, source, order in reversed(merges):
        part_ids[target, order] = part_ids[target].copy()
        part_ids[source] = part_ids[target, ::-1]
    return part_ids[:, 0]


def _partition_within_cells(items: DataFrame, num_parts: int) -> DataFrame:
    def partition_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("item")
        return cell.append_column(
            "part", [karmarkar_karp_partition(cell["size"].to_numpy(), num_parts)]
        )

    cells = items.select("item", "size", "cell").repartition(
        shuffle_partitions(items.sparkSession), "cell"
    )
    return stored(
        cells.groupBy("cell").applyInArrow(
            partition_cell, "item binary, size long, cell long, part int"
        )
    )


def balance_shards(items: DataFrame, shards: int, cell_items: int = 4096) -> DataFrame:
    """Assign a ``shard`` to each indivisible item, given its unique binary key (``item``) and ``size``.

    Each task processes at most a few cells (hash buckets). Differencing splits each cell's items into one bundle per
    shard. The bundles become the next level's items, until few enough remain for a final differencing pass. An
    oversized item ends up in its own bundle, so it is balanced globally rather than only within its cell.
    """
    cell_items = max(cell_items, 4 * shards)
    levels, reserved = [], items.limit(0)
    while (num_cells := -(-items.count() // cell_items)) > _SPARE_CELLS:
        bucketed = items.withColumn(
            "cell", F.pmod(F.xxhash64("item"), F.lit(num_cells))
        )
        reserved = reserved.unionByName(
            bucketed.where(f"cell < {_SPARE_CELLS}").drop("cell")
        )
        partitioned = _partition_within_cells(
            bucketed.where(f"cell >= {_SPARE_CELLS}"), shards
        )
        levels.append(
            partitioned.selectExpr(
                "item",
                "size",
                f"binary(concat_ws('/', {len(levels)}, cell, part)) AS bundle",
            )
        )
        items = stored(
            levels[-1]
            .groupBy(F.col("bundle").alias("item"))
            .agg(F.sum("size").alias("size"))
        )
    final_items = items.unionByName(reserved).withColumn("cell", F.lit(0).cast("long"))
    assignments = _partition_within_cells(final_items, shards).selectExpr(
        "item", "part AS shard"
    )
    for level in reversed(levels):
        unpacked = level.join(
            assignments.withColumnRenamed("item", "bundle"), "bundle"
        ).select("item", "shard")
        passthrough = assignments.join(
            level.selectExpr("bundle AS item").distinct(), "item", "left_anti"
        )
        assignments = stored(unpacked.unionByName(passthrough))
    return assignments


def assign_shards(
    docs: DataFrame, shards: int = 16, cell_items: int = 4096
) -> DataFrame:
    """Build a manifest of each document's ``doc_id``, ``size``, ``text_crc32``, ``digest``, ``shard`` and ``slot``.

    Size is the UTF-8 byte length plus 1 for a separator, so a null or empty text has size 1. Texts with the same
    SHA-256 ``digest`` always share a shard; a group larger than the average shard size gets a dedicated shard.
    Slots number each shard's rows, including duplicates, from 0 in pseudorandom order. Text is never shuffled.
    """
    metadata = docs.selectExpr(
        f"{DOC_ID} AS doc_id",
        f"octet_length({TEXT}) + 1L AS size",
        f"crc32({TEXT}) AS text_crc32",
        _DIGEST_SQL,
    )
    rows = assign_hash_groups(metadata, ["doc_id", "digest"], _SLOT_BLOCK_ROWS)
    digest_sizes = stored(
        rows.groupBy(F.col("digest").alias("item")).agg(F.sum("size").alias("size"))
    )
    assignments = stored(
        rows.join(
            balance_shards(digest_sizes, shards, cell_items).withColumnRenamed(
                "item", "digest"
            ),
            "digest",
        )
    )
    # Number rows within each block and add the block's cumulative offset, so no task sorts a whole shard.
    block_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("group")
    ) - F.col("count")
    first_slots = (
        assignments.groupBy("shard", "group")
        .count()
        .select("shard", "group", block_offset.alias("first_slot"))
    )
    block_window = Window.partitionBy("shard", "group").orderBy(
        F.xxhash64("doc_id", "digest"), "doc_id"
    )
    slot = F.col("first_slot") + F.row_number().over(block_window) - 1
    return assignments.join(first_slots, ["shard", "group"]).select(
        *metadata.columns, "shard", slot.alias("slot")
    )


def write_shards(docs: DataFrame, manifest: DataFrame, path: str) -> None:
    """Write the documents to a new Parquet table partitioned by shard. Any existing ``shard`` column is replaced."""
    sharded_docs = docs.selectExpr("struct(*) AS row", _DIGEST_SQL).join(
        manifest.select("digest", "shard").distinct(), "digest"
    )
    rows = sharded_docs.select(
        F.col("row").withField("shard", F.col("shard")).alias("row")
    ).select("row.*")
    rows.write.parquet(path, partitionBy="shard")
