"""Batch jobs that process stored messages from the live feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wearwatch.functions.times import instant_text
from wearwatch.operators import feed
from wearwatch.operators.frames import repartition_small_input
from wearwatch.operators.messages import (
    decode_messages,
    encode_records,
    get_invalid_messages,
    parse_messages,
)
from wearwatch.operators.windows import (
    WINDOW_COLUMNS,
    in_time_panes,
    thin_hot_panes,
    window_features,
)
from wearwatch.schema import RECORD_FIELDS, RECORD_FLAGS, SENSORS
from wearwatch.session import job
from wearwatch.sources.scratch import materialize, new_scratch_path
from wearwatch.sources.tables import read_table
from wearwatch.sources.topics import open_topic
from wearwatch.sources.versions import save_table


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(
        read_table(spark, data_dir, "sensor_messages"), "msg_offset"
    )


def _materialize_records(
    spark: SparkSession, data_dir: str, without: Sequence[str]
) -> DataFrame:
    """Materialize the decoded records, excluding the ``without`` columns, to avoid reparsing on each read."""
    return materialize(message_decode(spark, data_dir).drop(*without))


@job
def message_decode(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Decode valid messages into typed records. With ``strict``, an invalid message fails the job.

    A valid message is exactly one JSON object with every field present and correctly typed. Timestamps are
    truncated to microseconds, and ``instant_ms`` to milliseconds.
    """
    return decode_messages(_read_messages(spark, data_dir), strict)


@job
def message_quarantine(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Quarantine messages that cannot be decoded, with a rejection reason for each.

    The first matching reason is reported, in this order: 'not_object', 'missing_field', 'wrong_type', 'bad_instant'.
    """
    return save_table(
        get_invalid_messages(parse_messages(_read_messages(spark, data_dir))),
        quarantine,
    )


@job
def message_encode(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    brokers: str | None = None,
) -> DataFrame:
    """Republish the records as normalized JSON messages keyed by machine.

    Fields are serialized in a fixed order, omitting extra fields and null predictions. ``output`` is a Kafka
    topic if ``brokers`` is set, otherwise a directory.
    """
    messages = encode_records(materialize(message_decode(spark, data_dir)))
    open_topic(output or new_scratch_path(spark, "messages"), brokers).write(messages)
    instant_expr = f"{instant_text('instant')} AS instant_text"
    has_prediction_expr = "prediction IS NOT NULL AS has_prediction"
    return messages.selectExpr(
        "msg_offset", "msg_key", instant_expr, "msg_value", has_prediction_expr
    )


@job
def message_dedup_last_arrival(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an archive deduplicated by machine and millisecond timestamp, keeping the last record to arrive.

    Corrections replace earlier records. ``copies`` is the number of records per key before deduplication.
    """
    records = message_decode(spark, data_dir)
    return save_table(
        feed.newest_record(records, ["machine", "instant_ms"], {"copies": "count(1)"}),
        output,
    )


@job
def message_drop_stale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop stale records, keeping those that advance their machine's maximum event time in arrival order.

    The streaming job processes the same records. A future-dated record causes the machine's subsequent records
    to be dropped until their event time exceeds its timestamp.
    """
    return feed.filter_fresh_records(
        _materialize_records(
            spark, data_dir, without=["msg_key", "received_at", "instant_ms"]
        )
    )


@job
def last_records_per_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's latest 36 records, which are the input to its current features.

    Records are ranked by millisecond timestamp, with ties broken by arrival order. ``recency`` is 1 for the latest.
    """
    return feed.get_latest_records(message_decode(spark, data_dir)).select(
        "msg_offset", *RECORD_FIELDS, "recency"
    )


@job
def machine_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each warmed-up machine's latest reading and rolling statistics, rounded for display.

    A machine is warmed up once it has 36 distinct millisecond timestamps. The statistics include late and
    duplicate records.
    """
    return feed.get_machine_status(
        _materialize_records(
            spark, data_dir, without=["msg_key", "received_at", *RECORD_FLAGS]
        )
    )


@job
def message_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each machine's feed for stale, duplicate, lost, delayed and incorrectly keyed messages.

    Lost messages are inferred from missing ticks. A pause is a gap of more than 200 seconds between messages.
    """
    return feed.compute_feed_health(
        _materialize_records(spark, data_dir, without=[*SENSORS, *RECORD_FLAGS])
    )


@job
def sliding_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute sliding-window features by event time, so late records are assigned to the correct windows.

    Windows are 200 seconds long and slide every 4 seconds. For each window that reaches 36 distinct millisecond
    timestamps, returns the latest record and statistics over the last 12, 24 and 36 records.
    """
    panes = thin_hot_panes(
        in_time_panes(
            _materialize_records(spark, data_dir, without=["msg_key"]), "instant"
        )
    )
    return window_features(panes).selectExpr(*WINDOW_COLUMNS)


@job
def live_sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each machine's live sensor values against its historical baseline.

    Returns one row per machine and sensor. ``n_outside`` counts live values more than three historical
    standard deviations from the historical mean.
    """
    return feed.compute_sensor_drift(
        message_decode(spark, data_dir), read_table(spark, data_dir, "telemetry")
    )
