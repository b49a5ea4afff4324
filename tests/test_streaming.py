"""Tests for streaming job guarantees: recovery, bounded state, quarantine and model swaps."""

from datetime import timedelta
from shutil import copy

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_fleet import START, make_message_json
from tests.support import override_size_limits, assert_same_rows, options, run_sql
from wearwatch.models.folder import load_models
from wearwatch.plans.live import (
    score_across_releases,
    stream_machine_log,
    stream_model_swap,
    stream_score_messages,
)
from wearwatch.schema import MESSAGE_SCHEMA
from wearwatch.session import BATCH_BYTES_KEY
from wearwatch.sources import filesystem
from wearwatch.sources.tables import read_fleet, read_table
from wearwatch.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka,
    open_topic,
    to_kafka,
)
from wearwatch.streaming import tables
from wearwatch.streaming.replay import Replay, compute_median_boundary, replay_table


@pytest.fixture
def halves(spark, odd_dir) -> Replay:
    messages_df = read_table(spark, odd_dir, "sensor_messages")
    return Replay(
        messages_df, "msg_offset", compute_median_boundary(messages_df, "msg_offset")
    )


def send_messages(spark, topic: FolderTopic, **seconds: range) -> None:
    """Append a topic segment with one message per machine for each second in that machine's range."""
    events = sorted(
        (START + timedelta(seconds=second), second, machine)
        for machine in seconds
        for second in seconds[machine]
    )
    rows = [
        (tick, timestamp, machine, make_message_json(machine, timestamp, tick))
        for timestamp, tick, machine in events
    ]
    topic.write(spark.createDataFrame(rows, MESSAGE_SCHEMA))


def crash_before_state_commit(monkeypatch, run_job) -> None:
    create_text = filesystem.create_text

    def fail_on_state_write(session, path, text):
        if "/state/" in path:
            raise InterruptedError("power cut")
        create_text(session, path, text)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(filesystem, "create_text", fail_on_state_write)
        run_job()


def test_stream_machine_log_processes_each_file_exactly_once(spark, odd_dir, tmp_path):
    fleet = read_fleet(spark, odd_dir)
    for name in ("machines", "machine_errors", "maint", "failures"):
        copy(f"{odd_dir}/{name}.parquet", tmp_path)
    for predicate in ("volt > 50", "(volt > 50) IS NOT true"):
        fleet.telemetry.where(predicate).write.mode("append").parquet(
            f"{tmp_path}/telemetry.parquet"
        )
        log_df = stream_machine_log(spark, str(tmp_path), log=f"{tmp_path}/log")
    assert_same_rows(log_df, run_sql(odd_dir, "machine_log_flags"))


def test_new_model_release_scores_immediately_using_existing_state(spark, odd_dir):
    models = load_models(spark, f"{odd_dir}/model_files.parquet")
    scored_df = score_across_releases(
        read_table(spark, odd_dir, "sensor_messages"), [models.limit(0), models]
    )
    baseline_rows = (
        run_sql(odd_dir, "live_predictions")
        .select(["msg_offset", "has_model", "prediction"])
        .to_pylist()
    )
    swap_offset = (
        scored_df.where("model_release = 2").selectExpr("min(msg_offset)").first()[0]
    )
    assert (
        scored_df.count() == len(baseline_rows)
        and scored_df.where(f"msg_offset < {swap_offset} AND has_model").isEmpty()
    )
    post_swap_df = scored_df.where(f"msg_offset >= {swap_offset}").select(
        *baseline_rows[0]
    )
    assert_same_rows(
        post_swap_df, [row for row in baseline_rows if row["msg_offset"] >= swap_offset]
    )


def test_mid_stream_swap_replaces_only_retrained_models(spark, odd_dir):
    def to_indexed_pandas(df):
        return df.toPandas().set_index(["machine", "instant"]).sort_index()

    swapped = to_indexed_pandas(stream_model_swap(spark, odd_dir))
    deployed = to_indexed_pandas(stream_score_messages(spark, odd_dir))
    retrained = to_indexed_pandas(
        stream_score_messages(
            spark, odd_dir, f"{odd_dir}/retrained_model_files.parquet"
        )
    )
    is_retrained = (swapped.model_release == 2) & swapped.index.isin(
        ["Machine1", "Machine2", "Machine5"], "machine"
    )
    assert 0 < is_retrained.sum() < len(swapped)
    np.testing.assert_array_equal(
        swapped.prediction,
        retrained.prediction.where(is_retrained, deployed.prediction),
    )


def test_replay_writes_multiple_segments_in_offset_order_for_any_batch_size(
    spark, odd_dir
):
    for batch_bytes, min_segments in ((10**9, 2), (10_000, 5)):
        with options(spark, {BATCH_BYTES_KEY: batch_bytes}):
            replay = replay_table(spark, odd_dir, "sensor_messages", "msg_offset")
        for _ in range(100):
            replay.release()
        segments = [
            sorted(spark.read.parquet(path).collect())
            for path in replay.topic.segments(spark)
        ]
        assert len(segments) >= min_segments and all(segments)
        assert sum(segments, []) == sorted(
            read_table(spark, odd_dir, "sensor_messages").collect()
        )


def test_only_broker_timestamp_is_used_as_arrival_time(spark):
    columns = "binary('k') key, binary('v') value, 7L offset, timestamp_millis(1500) timestamp"
    create_time_row, log_append_time_row = from_kafka(
        spark.sql(f"SELECT {columns}, explode(array(0, 1)) timestampType")
    ).collect()
    assert tuple(map(str, log_append_time_row)) == (
        "7",
        "1970-01-01 00:00:01.500000",
        "k",
        "v",
    )
    assert create_time_row.received_at.year > 2020
    assert open_topic("input", "broker:9092") == KafkaTopic("broker:9092", "input")
    assert open_topic("data/input", "broker:9092") == FolderTopic("data/input")


def test_to_kafka_splits_hot_key_into_bounded_ordered_chunks(spark):
    columns = (
        "id AS msg_offset",
        "if(id % 10 = 0, 'other', 'rig') AS msg_key",
        "string(id) AS msg_value",
    )
    with override_size_limits(spark, group_rows=200):
        chunks = [
            chunk.collect()
            for chunk in to_kafka(spark.range(1000).selectExpr(*columns).repartition(4))
        ]
    assert [len(chunk) for chunk in chunks] == [100, 200, 200, 200, 200, 100]
    assert [int(row.value) for chunk in chunks for row in chunk] == sorted(
        range(1000), key=lambda offset: offset % 10 > 0
    )
