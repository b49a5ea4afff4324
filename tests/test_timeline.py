"""Tests that Timeline matches a pure-Python reference, with and without key splitting."""

from random import Random

import pytest

from tests.support import override_size_limits, assert_same_rows
from wearwatch.operators import skew
from wearwatch.operators.scans import (
    ColumnPlan,
    scan_next_non_null,
    scan_exclusive,
    scan_inclusive,
)
from wearwatch.operators.timeline import Timeline

SCANS = {
    "highest": scan_exclusive("max", "value"),
    "total": scan_inclusive("sum", "value"),
    "opening": scan_inclusive("first", "value"),
    "previous": scan_exclusive("last", "value"),
    "following": scan_next_non_null("value"),
}


@pytest.fixture(scope="module")
def series() -> dict[str, list[int | None]]:
    rng = Random(3)
    sparse = [rng.randint(-9, 9) if rng.random() < 0.03 else None for _ in range(400)]
    return {
        "sparse": sparse,
        "dense": [rng.randint(-9, 9) for _ in range(150)],
        "blank": [None] * 3,
        "lone": [1],
    }


@pytest.fixture(params=["whole", "split", "too many hot keys to name"])
def line(request, spark, series, monkeypatch):
    if request.param == "too many hot keys to name":
        monkeypatch.setattr(skew, "NAMED_HOT_KEYS", 2)
    rows = [
        (key, time, value)
        for key, values in series.items()
        for time, value in enumerate(values)
    ]
    df = spark.createDataFrame(
        Random(4).sample(rows, len(rows)), "key string, time int, value int"
    )
    with override_size_limits(
        spark, group_rows=1000 if request.param == "whole" else 100
    ):
        yield Timeline.of(df, ["key"], ["time"])


def reference_scans(series: dict[str, list]) -> list[dict]:
    def drop_nulls(values: list) -> list:
        return [value for value in values if value is not None]

    return [
        {
            "key": key,
            "position": index + 1,
            "length": len(values),
            "highest": max(drop_nulls(values[:index]), default=None),
            "total": (
                sum(prefix) if (prefix := drop_nulls(values[: index + 1])) else None
            ),
            "opening": next(iter(prefix), None),
            "previous": next(reversed(drop_nulls(values[:index])), None),
            "following": next(iter(drop_nulls(values[index + 1 :])), None),
        }
        for key, values in series.items()
        for index in range(len(values))
    ]


def test_scans_match_reference_over_unbounded_ranges(line, series):
    assert_same_rows(
        line.scan(SCANS).rows.drop("time", "value"), reference_scans(series)
    )


def test_rows_are_renumbered_after_filter(line, series):
    column_plan = ColumnPlan(
        totals={"least": "min(value)"}, scans={"seen": scan_inclusive("sum", "1")}
    )
    filtered = (
        line.derive(column_plan).where("value > least AND seen % 7 != 0").scan(SCANS)
    )
    expected = {
        key: [
            v
            for row_number, v in enumerate(values, 1)
            if v is not None and v > min({*values} - {None}) and row_number % 7
        ]
        for key, values in series.items()
    }
    assert_same_rows(
        filtered.rows.select("key", "position", "length", *SCANS),
        reference_scans(expected),
    )


def test_window_frames_can_exceed_block_size(line, series):
    windowed_df = line.nearby(
        84, lambda over: {"earliest": f"min(time) {over}"}
    ).rows.select("key", "time", "earliest")
    times = [
        (key, time) for key, values in series.items() for time in range(len(values))
    ]
    assert_same_rows(
        windowed_df,
        [
            {"key": key, "time": time, "earliest": max(time - 84, 0)}
            for key, time in times
        ],
    )


def test_recomputation_after_shuffle_file_loss_is_deterministic(spark, line, series):
    scanned_df = line.scan(SCANS).rows.drop("time", "value")
    scanned_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(scanned_df, reference_scans(series))


def test_duplicate_rows_of_one_key_are_distributed_across_partitions(spark):
    duplicates_df = spark.range(20_000, numPartitions=8).selectExpr(
        "'rig' AS key", "0 AS time", "1 AS value"
    )
    with override_size_limits(spark):
        scanned_df = (
            Timeline.of(duplicates_df, ["key"], ["time"])
            .scan({"total": scan_inclusive("sum", "value")})
            .rows
        )
        result = scanned_df.selectExpr(
            "position", "total", "spark_partition_id() AS task"
        ).toPandas()
    assert (
        sorted(result.position) == list(range(1, 20_001))
        and (result.total == result.position).all()
    )
    assert result.task.value_counts().max() < 0.4 * len(result)


def test_salting_handles_any_number_of_hot_keys(spark):
    df = spark.range(60_000).selectExpr("id % 2000 AS key", "id")
    lookup_df = spark.range(2001).toDF("key")
    with override_size_limits(spark, group_rows=20):
        salted_df, replicated_df = skew.salt_hot_keys(df, lookup_df, "key")
        group_sizes = (
            salted_df.join(replicated_df, ["key", "_salt"])
            .groupBy("key", "_salt")
            .count()
            .toPandas()
        )
    assert group_sizes["count"].sum() == 60_000 and group_sizes["count"].max() < 20


def test_salting_caps_lookup_replication_by_row_weight(spark):
    df = spark.range(20_000).selectExpr("id % 2 AS key", "id")
    lookup_df = spark.createDataFrame([(0, 1), (1, 1000)], "key long, nodes int")
    with override_size_limits(spark, group_rows=1000):
        salted_df, replicated_df = skew.salt_hot_keys(
            df, lookup_df, "key", weight="nodes"
        )
        assert dict(replicated_df.groupBy("key").count().collect()) == {0: 160, 1: 10}
        assert salted_df.join(replicated_df, ["key", "_salt"]).count() == 20_000
