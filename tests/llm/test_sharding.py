import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np

from tests.llm.corpora import (
    to_multiset,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from wearwatch.llm.sharding import assign_shards, karmarkar_karp_partition, write_shards


def get_shard_sizes(manifest):
    totals = Counter()
    for row in manifest:
        totals[row.shard] += row.size
    return sorted(totals.values())


def test_karmarkar_karp_matches_known_partitions():
    sizes = np.array([8, 7, 6, 5, 4])
    assert sorted(np.bincount(karmarkar_karp_partition(sizes, 2), sizes)) == [14, 16]
    assert sorted(np.bincount(karmarkar_karp_partition(sizes, 3), sizes)) == [8, 11, 11]
    assert len(set(karmarkar_karp_partition(np.array([5, 5, 5]), 16))) == 3


def test_karmarkar_karp_balances_better_than_greedy():
    sizes = np.array(random.Random(2).choices(range(10**5, 10**6), k=500))
    greedy_totals = np.zeros(8, np.int64)
    for size in sorted(sizes, reverse=True):
        greedy_totals[greedy_totals.argmin()] += size
    assert (
        np.ptp(np.bincount(karmarkar_karp_partition(sizes, 8), sizes))
        < np.ptp(greedy_totals) / 10
    )


def test_manifest_covers_edge_case_rows_and_colocates_duplicate_texts(spark, tmp_path):
    rows = make_edge_case_rows() + [
        (i, generate_text(i % 150, 20 + i % 50)) for i in range(400)
    ]
    docs = create_corpus_df(spark, rows)
    manifest_df = assign_shards(docs, shards=5)
    manifest = manifest_df.collect()
    encoded = [(row[0], (row[1] or "").encode()) for row in rows]
    assert to_multiset(row[:3] for row in manifest) == to_multiset(
        (doc_id, len(data) + 1, crc32(data)) for doc_id, data in encoded
    )
    assert len({(row.text_crc32, row.shard) for row in manifest}) == len(
        {data for _, data in encoded}
    )
    slots_by_shard = defaultdict(list)
    for row in manifest:
        slots_by_shard[row.shard].append(row.slot)
    assert sorted(slots_by_shard) == [0, 1, 2, 3, 4] and all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert to_multiset(
        assign_shards(create_corpus_df(spark, rows, 1), shards=5)
    ) == to_multiset(manifest)
    write_shards(docs, manifest_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_multiset(written_df.select("doc_id", "shard")) == to_multiset(
        (row.doc_id, row.shard) for row in manifest
    )
    assert written_df.columns == [*docs.columns, "shard"]


def test_hierarchical_partitioning_balances_skewed_groups_globally(spark):
    rows = [(i, generate_text(i, 5 + i % 40)) for i in range(3000)]
    rows += [(-1, "y" * 100)] * 900 + [(10_000 + i, "x" * 300) for i in range(2000)]
    manifest = assign_shards(
        create_corpus_df(spark, rows), shards=5, cell_items=50
    ).collect()
    *other_sizes, largest_size = get_shard_sizes(manifest)
    assert len(manifest) == len(rows) and largest_size == 2000 * 301
    assert other_sizes[-1] - other_sizes[0] < 50


def test_empty_input_returns_empty_manifest(spark):
    assert assign_shards(create_corpus_df(spark, [])).count() == 0
