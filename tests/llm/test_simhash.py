import random
import re
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    assert_columns_preserved,
    to_multiset,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from wearwatch.llm.components import connected_components, relabel
from wearwatch.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    build_bucket_masks,
    simhash_components,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def partition(nodes, edges):
    """Return the connected components as a set of frozensets."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((component_by_node[a], component_by_node[b]), key=len)
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return set(map(frozenset, component_by_node.values()))


def brute_force_close_pairs(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


@pytest.fixture(scope="module")
def rows():
    edits = product(range(1, 20), range(0, 60, 4))
    edited_rows = [
        (100 * seed + extra_words, generate_text(seed, 300) + " more" * extra_words)
        for seed, extra_words in edits
    ]
    return [
        *make_edge_case_rows(),
        *edited_rows,
        (None, generate_text(1, 300)),
        (50, generate_text(2, 300).replace("ka", "KA")),
    ]


@pytest.fixture(scope="module")
def groups(rows):
    """Return the (doc_id, fingerprint) rows of each connected component, computed by all-pairs comparison."""
    fingerprinted_rows = [(row[0], reference_fingerprint(row[1])) for row in rows]
    fingerprints = {fingerprint for _, fingerprint in fingerprinted_rows}
    return [
        [row for row in fingerprinted_rows if row[1] in group]
        for group in partition(fingerprints, brute_force_close_pairs(fingerprints, 4))
    ]


def min_doc_id(group):
    return min((doc_id for doc_id, _ in group if doc_id is not None), default=None)


def test_components_match_brute_force(spark, rows, groups):
    assert max(len({fingerprint for _, fingerprint in group}) for group in groups) > 3
    expected = (
        (doc_id, f"{fingerprint:016x}", min_doc_id(group))
        for group in groups
        for doc_id, fingerprint in group
    )
    assert to_multiset(
        simhash_components(create_corpus_df(spark, rows))
    ) == to_multiset(expected)


def test_deduplication_keeps_one_row_per_component(spark, rows, groups):
    docs = create_corpus_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        (min_doc_id(group),) for group in groups
    )
    assert_columns_preserved(deduplicated_df, docs)


@pytest.mark.parametrize(
    "radius, pools", [(0, 9), (4, 1), (4, 10**4), (4, 10**7), (7, 500), (20, 3)]
)
def test_bit_flips_within_radius_leave_at_least_one_mask_unaffected(radius, pools):
    masks = build_bucket_masks(radius, pools)
    rng = random.Random(3)
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), radius))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_bucketed_tiled_search_preserves_connectivity_without_quadratic_output(spark):
    rng, fingerprints = random.Random(4), set()
    for cluster_size, max_flips in [(700, 3), *[(12, 5)] * 80]:
        center = rng.getrandbits(64)
        for _ in range(cluster_size):
            fingerprints.add(
                center
                ^ sum(
                    1 << bit for bit in rng.sample(range(64), rng.randint(0, max_flips))
                )
            )
    signed_fingerprints = (
        np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    )
    edges = find_near_duplicate_edges(
        spark.createDataFrame(zip(signed_fingerprints), "bits long"),
        4,
        pool_size=100,
        tile_size=16,
    ).collect()
    close_pairs = brute_force_close_pairs(signed_fingerprints, 4)
    assert partition(signed_fingerprints, edges) == partition(
        signed_fingerprints, close_pairs
    )
    assert len(edges) < len(close_pairs) / 5


def test_graph_contraction_merges_long_chains_and_hubs(spark):
    edges = [(node, node + 1) for node in range(300)] + [
        (-1, node) for node in range(1000, 1300)
    ]
    edges += [(node, node + 1) for node in range(2000, 2100, 2)] + [
        (5000, 5000),
        (1, 0),
    ]
    nodes = sorted({node for edge in edges for node in edge})
    labels = connected_components(
        spark.createDataFrame(edges, "a long, b long"), task_links=40
    )
    labeled_rows = relabel(
        spark.createDataFrame(zip(nodes, nodes), "node long, root long"), "root", labels
    ).collect()
    actual = {
        frozenset(row.node for row in labeled_rows if row.root == root)
        for root in {row.root for row in labeled_rows}
    }
    assert actual == partition(nodes, edges)


def test_empty_input_returns_no_components(spark):
    assert simhash_components(create_corpus_df(spark, [])).count() == 0
