"""Test job reports on a tiny corpus. Expected values for every column are computed by hand or with another library."""

from hashlib import sha256
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import to_multiset, create_corpus_df, generate_text
from wearwatch.__main__ import main
from wearwatch.llm import jobs

NOTICE = "The MIT license; the GNU Lesser General Public License. All rights reserved."
ROWS = [(1, None), (2, "!"), (3, NOTICE), (4, f"a{'é' * 300}b")]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("tiny")
    pq.write_table(
        create_corpus_df(spark, ROWS).toArrow(), corpus_dir / "documents.parquet"
    )
    return str(corpus_dir)


def digest(text: str | None) -> str:
    return sha256((text or "").encode()).hexdigest()


def test_repeated_passages_report(spark, data_dir):
    unchanged_rows = [
        (doc_id, len(text or ""), 0, 0, digest(text)) for doc_id, text in ROWS[:3]
    ]
    report_df = jobs.repeated_passages(spark, data_dir).drop("spans")
    assert to_multiset(report_df) == to_multiset(
        [*unchanged_rows, (4, 602, 600, 1, digest("ab"))]
    )


def test_license_report(spark, data_dir):
    unlicensed_rows = [
        (doc_id, num_words, 0, None, None, "", "", 0.0)
        for doc_id, num_words in ((1, 0), (2, 0), (4, 1))
    ]
    licensed_row = (3, 12, 2, 1, 6, "gpl,mit", "gpl,lgpl,mit,proprietary", 0.8)
    assert to_multiset(jobs.license_report(spark, data_dir)) == to_multiset(
        [*unlicensed_rows, licensed_row]
    )


def test_byte_pair_round_trip_report(spark, data_dir):
    rows = sorted(map(tuple, jobs.byte_pair_round_trip(spark, data_dir).collect()))
    assert rows[:2] == [
        (1, 0, digest(""), digest("")),
        (2, 1, digest("0"), digest("!")),
    ]
    assert [row[3] for row in rows] == [digest(text) for _, text in ROWS]


def test_job_runs_from_cli(spark, data_dir, tmp_path):
    main(
        ["shard_manifest", data_dir, "--shards", "2", "--save", f"{tmp_path}/manifest"],
        modules=[jobs],
    )
    manifest_df = spark.read.parquet(f"{tmp_path}/manifest")
    assert sorted(
        row[1] for row in manifest_df.groupBy("shard").sum("size").collect()
    ) == [1 + 2 + 77, 603]
    assert tuple(manifest_df.where("doc_id = 2").drop("shard", "slot").first()) == (
        2,
        2,
        crc32(b"!"),
        "bytes",
        None,
    )


def test_invalid_utf8_is_read_as_replacement_characters(spark, tmp_path):
    # The text is corrupted on purpose.
    docs = spark.sql(
        "SELECT 1L AS doc_id, explode(array(string(X'61FF62'), 'a�b')) AS text"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.document_fingerprints(spark, str(tmp_path)).distinct().count() == 1
    assert to_multiset(
        jobs.word_piece_counts(spark, str(tmp_path)).select("n_words")
    ) == to_multiset([(3,), (3,)])


@pytest.mark.parametrize(
    "job", [jobs.shard_manifest, jobs.packing_plan, jobs.near_duplicate_groups]
)
def test_recomputation_after_shuffle_file_loss_is_deterministic(spark, tmp_path, job):
    rows = [(i, generate_text(i % 50, 30)) for i in range(200)] + [(7, NOTICE)] * 100
    pq.write_table(
        create_corpus_df(spark, rows).toArrow(), tmp_path / "documents.parquet"
    )
    result_df = job(spark, str(tmp_path))
    expected = to_multiset(result_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert to_multiset(result_df) == expected
