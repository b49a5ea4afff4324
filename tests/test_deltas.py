"""Tests for compaction, file listing and version cleanup in tables stored as incremental deltas."""

from itertools import product

import pytest
from tests.support import override_size_limits
from wearwatch.operators.frames import top_n_per_group
from wearwatch.sources import deltas, filesystem
from wearwatch.sources.deltas import DeltaTables, MergeSpec
from wearwatch.sources.topics import FolderTopic
from wearwatch.sources.versions import VersionStore

UPSERT_WITH_DELETES = MergeSpec(
    ["id"], lambda df: top_n_per_group(df, ["id"], "_commit DESC", 1), "value IS NULL"
)


def count_rows_written(spark, table: DeltaTables) -> int:
    return spark.read.parquet(f"{table.versions.latest().path}/rows").count()


def test_compaction_merges_small_deltas_together_and_large_deltas_into_base(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(deltas, "_MOST_DELTAS", 3)
    table, expected, written_counts = (
        DeltaTables(spark, str(tmp_path), rows=UPSERT_WITH_DELETES),
        {},
        [],
    )
    large_batches = [
        {key: key * factor for key in range(start, 5000)}
        for start, factor in ((0, 7), (10, 11), (10, 13))
    ]
    for changes in (
        large_batches[0],
        {1: None},
        {2: 5},
        {1: 8, 3: None},
        {2: None},
        large_batches[1],
        large_batches[2],
        {4: 0},
    ):
        table.commit(
            {
                "rows": spark.createDataFrame(
                    changes.items(), "id long, value long"
                ).coalesce(1)
            }
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        written_counts.append(count_rows_written(spark, table))
        assert dict(table.read().collect()) == expected
        assert (
            len({path.split("/")[-3] for path in table.unresolved().inputFiles()}) <= 3
        )
    assert written_counts[:5] == [5000, 1, 1, 3, 1]
    assert table.unresolved().where("_commit = 1 OR value IS NULL").isEmpty()
    with override_size_limits(spark):
        table.commit({"rows": spark.createDataFrame([(5, 1)], "id long, value long")})
        assert dict(table.read().collect()) == expected | {5: 1}


def test_cleanup_deletes_only_superseded_versions_written_by_same_instance(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(deltas, "_GRACE_COMMITS", 0)
    monkeypatch.setattr(deltas, "_MOST_DELTAS", 1)
    DeltaTables(spark, str(tmp_path), rows=MergeSpec()).commit({"rows": spark.range(1)})
    table = DeltaTables(spark, str(tmp_path), rows=MergeSpec())
    for row_id in (1, 2, 3):
        table.commit({"rows": spark.range(row_id, row_id + 1)})
    assert [version.number for version in table.versions.committed()] == [1, 4]
    assert len(list(tmp_path.glob("v*"))) == 2 and sorted(
        row.id for row in table.read().collect()
    ) == [0, 1, 2, 3]


def test_finds_latest_version_and_segment_without_full_listing(
    spark, tmp_path, monkeypatch
):
    versions = VersionStore(spark, f"{tmp_path}/table")
    topic = FolderTopic(f"{tmp_path}/topic")
    version_numbers = [
        1000 * (1000 * millions + thousands) + ones
        for millions, thousands, ones in product(range(4), repeat=3)
    ]
    for number in version_numbers:
        with versions.publish(number):
            (tmp_path / "draft").mkdir()
            topic.add_segment(spark, f"{tmp_path}/draft", number)
    (tmp_path / "topic/0000/009/000").mkdir(parents=True)
    listed_paths = []
    original_matching = filesystem.matching

    def spy(*args):
        listed_paths.extend(matches := original_matching(*args))
        return matches

    monkeypatch.setattr(filesystem, "matching", spy)
    assert (
        versions.latest().number == version_numbers[-1]
        and versions.has(1002)
        and not versions.has(1004)
    )
    assert topic.segments(spark, last=1)[0].endswith(
        f"segment-{version_numbers[-1]:013d}"
    )
    assert len(listed_paths) < len(version_numbers) / 2
    assert [version.number for version in versions.committed()] == version_numbers
