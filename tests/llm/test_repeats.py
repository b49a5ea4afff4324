import random
import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    assert_columns_preserved,
    to_multiset,
    create_corpus_df,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)
from tests.support import override_size_limits
from wearwatch.llm.chunks import chunks
from wearwatch.llm.corpus import limit_batch_sizes
from wearwatch.llm.corpus_index import CorpusIndex
from wearwatch.llm.repeats import find_repeats, remove_repeats
from wearwatch.llm.suffix_index import SuffixIndex, sample_suffixes


def brute_force_repeats(rows, length):
    encoded = [(row[0], (row[1] or "").encode()) for row in rows]
    window_counts = Counter(
        data[start : start + length]
        for _, data in encoded
        for start in range(len(data) - length + 1)
    )
    for doc_id, data in encoded:
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if window_counts[data[start : start + length]] > 1:
                repeat_mask[start : start + length] = b"\1" * length
        retained_bytes = bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )
        yield doc_id, len(data), tuple(
            run.span() for run in re.finditer(b"\1+", repeat_mask)
        ), retained_bytes


def collect_repeats(docs, *arguments, **options):
    rows = find_repeats(docs, *arguments, **options).collect()
    return to_multiset(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    )


def generate_ascii_text(seed, length):
    return generate_text(seed, length).encode("ascii", "ignore").decode()[:length]


def test_injected_repeats_and_edge_case_rows_match_brute_force(spark):
    rows = make_edge_case_rows() + [
        (1, "a" * 400),
        (2, "b" * 401),
        (3, "xyz" * 3000),
        (4, "\0" * 900),
    ]
    rows += [
        (
            5,
            f"{generate_ascii_text('twice', 450)}|{generate_text(5, 100)}#{generate_ascii_text('twice', 450)}",
        )
    ]
    for length in (399, 400, 401, 1500):
        passage = generate_ascii_text(length, length)
        rows += [
            (length, f"{generate_text(-length, 70)}<{passage}>"),
            (-length, f"[{passage}]{generate_text(length + 0.5, 70)}"),
        ]
    split_passage = generate_ascii_text("halves", 600)
    rows += [(6, split_passage), (7, split_passage[:300]), (8, split_passage[300:])]
    assert collect_repeats(create_corpus_df(spark, rows, 4)) == to_multiset(
        brute_force_repeats(rows, 400)
    )


@pytest.mark.parametrize("batches, task_variants", [(1, 1), (5, 4)])
def test_dense_overlapping_repeats_match_brute_force_on_all_code_paths(
    spark, batches, task_variants
):
    rng = random.Random(batches)
    fragments = ["".join(rng.choices("abé", k=rng.randint(3, 40))) for _ in range(30)]
    rows = [
        (
            doc_id,
            "".join(rng.choices(fragments + list("0123456789"), k=rng.randint(0, 9))),
        )
        for doc_id in range(200)
    ]
    with override_size_limits(spark):
        assert collect_repeats(
            create_corpus_df(spark, rows, 5), 24, batches, task_variants
        ) == to_multiset(brute_force_repeats(rows, 24))


def test_levels_merge_geometrically_and_preserve_cross_batch_matches(spark):
    index = SuffixIndex(spark, 2)
    level_sizes = []
    matched_ids = []
    for batch_id, seed in enumerate(["a", "b", "c", "c", "a"]):
        matches_df = index.add(
            sample_suffixes(
                create_corpus_df(spark, [(batch_id, generate_text(seed, 200))], 1), 400
            )
        )
        matched_ids.append({row.key_id for row in matches_df.collect()})
        level_sizes.append([level.batches for level in index.levels])
    assert level_sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1]]
    assert matched_ids == [set(), set(), set(), {2, 3}, {0, 4}]
    older_df, newer_df = (level.suffixes for level in index.levels)
    assert "Exchange" not in get_physical_plan(
        older_df.hint("merge").join(newer_df, "prefix")
    )
    index.close()
    assert matches_df.count() > 0


def test_matches_are_not_written_as_one_file_per_bucket(spark):
    index = SuffixIndex(spark, 16)
    for batch_id in range(2):
        matches_df = index.add(
            sample_suffixes(
                create_corpus_df(spark, [(batch_id, generate_text("same", 3000))], 1),
                400,
            )
        )
    assert {row.key_id for row in matches_df.collect()} == {0, 1}
    assert len(matches_df.inputFiles()) <= 4


def crash(*arguments):
    raise InterruptedError


def test_batch_can_be_retried_after_match_write_fails(spark, tmp_path, monkeypatch):
    index = CorpusIndex(spark, str(tmp_path))
    rows = [(doc_id, generate_text("same", 90)) for doc_id in (1, 2)]
    index.add("first", create_corpus_df(spark, rows[:1]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("wearwatch.sources.versions.write_parquet", crash)
        index.add("second", create_corpus_df(spark, rows[1:]))
    index.add("second", create_corpus_df(spark, rows[1:]))
    assert {row.key_id for row in index.matches().collect()} == {1, 2}


def test_persisted_index_accepts_incremental_batches_after_crash(
    spark, tmp_path, monkeypatch
):
    index_dir = f"{tmp_path}/today's index"
    passage = generate_ascii_text("shared", 700)
    daily_batches = {
        "first": [
            (1, f"<{passage[:500]}>"),
            (2, f"[{passage}]"),
            (3, generate_text(3, 90)),
        ],
        "empty": [],
        "third": [
            (4, f"({passage[250:]})"),
            (3, generate_text(3, 90)),
            (None, None),
            (5, generate_text(5, 90)),
        ],
    }
    index = CorpusIndex(spark, index_dir)
    for batch_name in ("first", "empty"):
        index.add(batch_name, create_corpus_df(spark, daily_batches[batch_name]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("wearwatch.llm.suffix_index.stored", crash)
        index.add("third", create_corpus_df(spark, daily_batches["third"]))
    for batch_name, rows in daily_batches.items():
        CorpusIndex(spark, index_dir).add(batch_name, create_corpus_df(spark, rows))
    index, rows = CorpusIndex(spark, index_dir), [
        row for batch in daily_batches.values() for row in batch
    ]
    assert index.names == list(daily_batches) and [
        level.batches for level in index.arrays.levels
    ] == [2, 1]
    older_df, newer_df = (level.suffixes for level in index.arrays.levels)
    assert "Exchange" not in get_physical_plan(
        older_df.hint("merge").join(newer_df, "prefix")
    )
    assert collect_repeats(create_corpus_df(spark, rows), index=index) == to_multiset(
        brute_force_repeats(rows, 400)
    )
    with pytest.raises(ValueError, match="400 bytes"):
        CorpusIndex(spark, index_dir, 200)


def test_remove_repeats_preserves_all_rows_and_valid_utf8(spark):
    passage = generate_ascii_text("shared", 500)
    # The two characters after the passage share their first UTF-8 byte, so the repeat ends mid-character.
    rows = [
        (1, f"one{passage}é!"),
        (2, f"two{passage}è?"),
        (3, None),
        (None, "short"),
        *[(4, generate_text(4, 200))] * 2,
    ]
    docs = create_corpus_df(spark, rows)
    cleaned_df = remove_repeats(docs)
    expected = [
        (1, "one!", 4),
        (2, "two?", 4),
        (3, None, None),
        (None, "short", 5),
        (4, "", 0),
        (4, "", 0),
    ]
    assert to_multiset(cleaned_df.select("doc_id", "text", "n_chars")) == to_multiset(
        expected
    )
    assert_columns_preserved(cleaned_df, docs)


def test_arrow_batch_size_is_bounded_for_large_partition(spark, tmp_path, monkeypatch):
    def iter_chunks_with_size_check(batches, chunk_bytes):
        for batch in batches:
            if batch.nbytes > 3 * 2**20:
                raise ValueError(f"a batch of {batch.nbytes} bytes")
            yield from chunks([batch], chunk_bytes)

    for module in ("suffix_index", "repeats"):
        monkeypatch.setattr(
            f"wearwatch.llm.{module}.chunks", iter_chunks_with_size_check
        )
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    # Synthetic data: 6 MB of random hex digits, with each text appearing twice.
    docs = create_corpus_df(
        session,
        [
            (doc_id, random.Random(doc_id % 150).randbytes(10_000).hex())
            for doc_id in range(300)
        ],
        1,
    )
    assert collect_repeats(docs) == to_multiset(
        (doc_id, 20_000, ((0, 20_000),), b"") for doc_id in range(300)
    )
    index = CorpusIndex(session, str(tmp_path))
    index.add("all", docs)
    assert {row.key_id for row in index.matches().collect()} == set(range(300))


def test_limit_batch_sizes_restores_config_and_respects_lower_row_limit(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    with pytest.raises(InterruptedError), limit_batch_sizes(session):
        crash()
    assert session.conf.getAll == original_conf
    session.conf.set("spark.sql.parquet.columnarReaderBatchSize", 8)
    with limit_batch_sizes(session):
        assert session.conf.get("spark.sql.parquet.columnarReaderBatchSize") == "8"


def test_spans_are_removed_without_python_udf_even_mid_character(spark):
    passage = generate_ascii_text("shared", 500)
    # The characters before the passage share their last UTF-8 byte, and those after it share their first.
    result_df = find_repeats(
        create_corpus_df(
            spark, [(1, f"₩{passage}é!"), (2, f"©{passage}è?"), (3, None), (4, "é")]
        )
    )
    assert "EvalPython" not in get_physical_plan(result_df)
    retained_bytes = {row.doc_id: bytes(row.kept) for row in result_df.collect()}
    assert retained_bytes == {
        1: b"\xe2\x82\xa9!",
        2: b"\xc2\xa8?",
        3: b"",
        4: "é".encode(),
    }


def test_empty_input_returns_no_repeats(spark):
    assert find_repeats(create_corpus_df(spark, [])).count() == 0
