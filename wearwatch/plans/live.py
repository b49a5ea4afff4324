"""Replay stored messages through each streaming job.

A replay feeds the sensor_messages table to a job in offset order and returns the job's output.
It uses two or more micro-batches based on table size, unless ``batches`` is set; the result is the same either way.
Replays run the same jobs as the services, and a message is not visible to the job until its micro-batch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wearwatch.functions.times import SECOND
from wearwatch.models.folder import ModelFolder, load_models
from wearwatch.models.scoring import Scorer
from wearwatch.operators.frames import union_all, with_columns
from wearwatch.operators.messages import decode_messages
from wearwatch.operators.windows import WINDOW_COLUMNS
from wearwatch.plans.services import serve
from wearwatch.schema import FEATURES, LOG_SCHEMA, RECORD_FIELDS
from wearwatch.session import job, run_concurrently
from wearwatch.sources.scratch import new_scratch_path
from wearwatch.sources.tables import read_fleet, read_table, stream_table, table_path
from wearwatch.sources.topics import FolderTopic, compute_segment_boundaries
from wearwatch.sources.versions import VersionStore
from wearwatch.streaming import tables
from wearwatch.streaming.features import (
    ExpiringFeatures,
    NewestInWindow,
    WindowFeatures,
    fresh_features,
    late_tolerant_features,
)
from wearwatch.streaming.job import LiveJob, Sink, Step
from wearwatch.streaming.replay import (
    IMMEDIATE_TRIGGER_INTERVAL,
    Replay,
    compute_median_boundary,
    replay_table,
)
from wearwatch.streaming.scoring import (
    Alerts,
    Preview,
    Scoring,
    ScoringWithUpdates,
    alert_sink,
    decode_alerts,
    print_preview,
    record_sink,
)
from wearwatch.streaming.silences import Silences, decode_silences, silence_sink

_FEATURE_COLUMNS = ("msg_offset", "machine", "instant", "tick", *FEATURES)


def _create_replay(spark: SparkSession, data_dir: str, batches: int | None) -> Replay:
    return replay_table(spark, data_dir, "sensor_messages", "msg_offset", batches)


def _create_replay_and_scorer(
    spark: SparkSession, data_dir: str, models: str | None, batches: int | None
) -> list:
    deployed_models = load_models(spark, models or table_path(data_dir, "model_files"))
    return run_concurrently(
        spark,
        lambda: _create_replay(spark, data_dir, batches),
        lambda: Scorer(deployed_models),
    )


def _run_replay(replay: Replay, step: Step, sink: Sink, **options) -> None:
    live_job = LiveJob(
        replay.spark,
        replay.topic,
        new_scratch_path(replay.spark, "checkpoint"),
        step,
        sink,
        **options,
    )
    replay.feed(live_job.start(IMMEDIATE_TRIGGER_INTERVAL))
    live_job.close()


def _run_replay_and_read_output(
    replay: Replay, step: Step, columns: Sequence[str], **options
) -> DataFrame:
    output_store = VersionStore(replay.spark, new_scratch_path(replay.spark, "results"))
    _run_replay(
        replay,
        step,
        lambda batch_df, batch_id: output_store.append_once(
            batch_id, batch_df.selectExpr(*columns)
        ),
        **options,
    )
    return output_store.read_all()


@job
def stream_features(
    spark: SparkSession, data_dir: str, batches: int | None = None
) -> DataFrame:
    """Compute the 36 streaming features for each in-order record, starting with a machine's 36th.

    A record is in order if its event time is later than that of every previous record for its machine. All
    other records are dropped. Counters start at the tick of the first emitted record.
    """
    return _run_replay_and_read_output(
        _create_replay(spark, data_dir, batches), fresh_features, _FEATURE_COLUMNS
    )


@job
def stream_late_features(
    spark: SparkSession, data_dir: str, batches: int | None = None
) -> DataFrame:
    """Compute streaming features, including late and duplicate records in subsequent statistics.

    Late and duplicate records emit no rows of their own. Output for a machine starts once it has 36 distinct
    millisecond timestamps. Emitted rows are never updated.
    """
    return _run_replay_and_read_output(
        _create_replay(spark, data_dir, batches),
        late_tolerant_features,
        _FEATURE_COLUMNS,
    )


@job
def stream_state_expiry(
    spark: SparkSession, data_dir: str, batches: int | None = None
) -> DataFrame:
    """Compute streaming features, expiring a machine's state after 200 seconds of inactivity.

    Expiry restarts the warm-up. ``spell_offset`` is the offset of the first record in the machine's current session.
    """
    return _run_replay_and_read_output(
        _create_replay(spark, data_dir, batches),
        ExpiringFeatures(),
        (*_FEATURE_COLUMNS, "spell_offset"),
    )


@job
def stream_window_features(
    spark: SparkSession, data_dir: str, batches: int | None = None
) -> DataFrame:
    """Compute sensor statistics over a 200-second arrival-time window that slides every 4 seconds.

    Each window that reaches 36 distinct millisecond timestamps emits one row with its latest record. Windows
    still open at the end of the replay are flushed.
    """
    return _run_replay_and_read_output(
        _create_replay(spark, data_dir, batches), WindowFeatures(), WINDOW_COLUMNS
    )


@job
def stream_watermark_windows(
    spark: SparkSession,
    data_dir: str,
    delay_seconds: int = 30,
    quarantine: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Compute event-time sliding windows, using a watermark to close windows and drop late records.

    A record is included if it arrives less than ``delay_seconds`` after the end of the first window containing
    its event time. Later records are written to the ``quarantine`` directory with the reason 'late'.
    """
    window_step = WindowFeatures(allowed_delay=delay_seconds * SECOND)
    replay = _create_replay(spark, data_dir, batches)
    return _run_replay_and_read_output(
        replay,
        window_step,
        WINDOW_COLUMNS,
        quarantine=quarantine,
        too_late=window_step.too_late,
    )


@job
def stream_score_messages(
    spark: SparkSession,
    data_dir: str,
    models: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Score each in-order record with its machine's model, and return the decoded output messages.

    Scoring starts at a machine's 36th record. If the machine has no model, the record is still published with
    its original prediction.
    """
    replay, scorer = _create_replay_and_scorer(spark, data_dir, models, batches)
    output_topic = FolderTopic(new_scratch_path(spark, "predictions"))
    _run_replay(replay, Scoring(scorer), record_sink(output_topic))
    return decode_messages(output_topic.read(spark)).select(
        "msg_key", *RECORD_FIELDS, "prediction"
    )


@job
def stream_score_windowed(
    spark: SparkSession,
    data_dir: str,
    models: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Score the latest record in each sliding window, and return the decoded output messages.

    A record is scored at most once, and is skipped if a newer one arrives in the same 4-second slide interval.
    Only scored records update the counters.
    """
    replay, scorer = _create_replay_and_scorer(spark, data_dir, models, batches)
    output_topic = FolderTopic(new_scratch_path(spark, "predictions"))
    _run_replay(replay, Scoring(scorer, NewestInWindow()), record_sink(output_topic))
    return decode_messages(output_topic.read(spark)).selectExpr(
        "received_at AS window_end", *RECORD_FIELDS, "prediction"
    )


@job
def stream_score_restart(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Run the scoring service three times with the same checkpoint, tagging each prediction with its run number.

    The first run processes half of the messages, the second processes the rest, and the third has no new input.
    """
    messages = read_table(spark, data_dir, "sensor_messages")
    replay = Replay(
        messages, "msg_offset", compute_median_boundary(messages, "msg_offset")
    )
    checkpoint = new_scratch_path(spark, "checkpoint")
    output_topic = FolderTopic(new_scratch_path(spark, "predictions"))
    models = models or table_path(data_dir, "model_files")
    run_outputs, segments_read = [], 0
    for run_no in (1, 2, 3):
        replay.release()
        serve(
            spark,
            checkpoint,
            models,
            input=replay.topic.folder,
            output=output_topic.folder,
            drain=True,
        ).awaitTermination()
        run_outputs.append(
            with_columns(
                output_topic.read(spark, segments_read), {"run_no": f"{run_no}"}
            )
        )
        segments_read = len(output_topic.segments(spark))
    return decode_messages(union_all(run_outputs)).select(
        "msg_offset", "machine", "instant", "tick", "prediction", "run_no"
    )


@job
def stream_alerts(
    spark: SparkSession,
    data_dir: str,
    models: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Raise an alert when a machine's prediction changes to failure, and clear it when the prediction reverts.

    Alerts are published as messages keyed by machine. ``alert_no`` is a per-machine sequence number, shared by
    an alert and the message that clears it.
    """
    replay, scorer = _create_replay_and_scorer(spark, data_dir, models, batches)
    output_topic = FolderTopic(new_scratch_path(spark, "alerts"))
    _run_replay(replay, Alerts(Scoring(scorer)), alert_sink(output_topic))
    return decode_alerts(output_topic.read(spark))


@job
def stream_silence_alerts(
    spark: SparkSession,
    data_dir: str,
    models: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Raise an alert with a machine's last tick and predicted risk after 200 seconds of inactivity.

    Alert and resume events are published as messages keyed by machine. Returns one row per inactive period.
    Every machine times out when the replay ends, so its last row has no ``resumed_at``.
    """
    replay, scorer = _create_replay_and_scorer(spark, data_dir, models, batches)
    output_topic = FolderTopic(new_scratch_path(spark, "silences"))
    _run_replay(replay, Silences(Scoring(scorer)), silence_sink(output_topic))
    return decode_silences(output_topic.read(spark))


@job
def stream_console_preview(
    spark: SparkSession,
    data_dir: str,
    models: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Print and return the first ten scored records in each 4-second arrival-time interval."""
    replay, scorer = _create_replay_and_scorer(spark, data_dir, models, batches)
    preview_store = VersionStore(spark, new_scratch_path(spark, "preview"))

    def print_and_save(preview_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: print_preview(preview_df, batch_id),
            lambda: preview_store.append_once(batch_id, preview_df),
        )

    _run_replay(replay, Preview(Scoring(scorer)), print_and_save)
    return preview_store.read_all()


def score_across_releases(
    messages: DataFrame, model_releases: Sequence[DataFrame]
) -> DataFrame:
    """Replay messages through a single running job, publishing the next model release before each micro-batch."""
    spark = messages.sparkSession
    replay = Replay(
        messages,
        "msg_offset",
        compute_segment_boundaries(messages, "msg_offset", len(model_releases)),
    )
    model_folder = ModelFolder(spark, new_scratch_path(spark, "models"))
    output_store = VersionStore(spark, new_scratch_path(spark, "results"))
    columns = (
        "msg_offset",
        "machine",
        "instant",
        "tick",
        "has_model",
        "model_release",
        "prediction",
    )
    live_job = LiveJob(
        spark,
        replay.topic,
        new_scratch_path(spark, "checkpoint"),
        ScoringWithUpdates(model_folder),
        lambda batch_df, batch_id: output_store.append_once(
            batch_id, batch_df.select(*columns)
        ),
    )
    replay.feed(
        live_job.start(IMMEDIATE_TRIGGER_INTERVAL),
        before_segment=lambda segment_index: model_folder.publish(
            model_releases[segment_index]
        ),
    )
    return output_store.read_all()


@job
def stream_model_swap(
    spark: SparkSession,
    data_dir: str,
    models: str | None = None,
    retrained: str | None = None,
) -> DataFrame:
    """Score the feed with the deployed models, then hot-swap to the retrained models halfway through.

    Set ``retrained`` to a model directory to override the retrained_model_files table. Deployed models with no
    replacement stay active, and no machine repeats its warm-up. ``model_release`` identifies the release that
    scored each record.
    """
    model_paths = models or table_path(
        data_dir, "model_files"
    ), retrained or table_path(data_dir, "retrained_model_files")
    model_releases = [load_models(spark, path) for path in model_paths]
    return score_across_releases(
        read_table(spark, data_dir, "sensor_messages"), model_releases
    )


@job
def stream_latest_record(
    spark: SparkSession, data_dir: str, batches: int | None = None
) -> DataFrame:
    """Upsert each machine's latest record into a table as messages arrive.

    A late record never overwrites a newer one, but a correction with the same millisecond timestamp replaces
    the stored record. The ``archive_feed`` service runs this continuously.
    """
    latest_record_sink = tables.open_latest_record_table(
        spark, new_scratch_path(spark, "latest")
    )
    _run_replay(
        _create_replay(spark, data_dir, batches),
        tables.pass_through,
        latest_record_sink,
    )
    return latest_record_sink.table.read().drop("instant_ms")


@job
def stream_dedup_archive(
    spark: SparkSession, data_dir: str, batches: int | None = None
) -> DataFrame:
    """Upsert the live feed into an archive, deduplicating redelivered messages and applying corrections.

    Keeps one row per machine and millisecond timestamp, regardless of how late a duplicate arrives. The
    ``archive_feed`` service runs this continuously.
    """
    archive_sink = tables.open_archive_table(spark, new_scratch_path(spark, "archive"))
    _run_replay(
        _create_replay(spark, data_dir, batches), tables.pass_through, archive_sink
    )
    return archive_sink.table.read()


@job
def stream_machine_log(
    spark: SparkSession,
    data_dir: str,
    log: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Read new telemetry files since the last checkpoint, add event flags, and append to the machine log."""
    log = log or new_scratch_path(spark, "log")
    readings = stream_table(spark, data_dir, "telemetry")
    fleet = read_fleet(spark, data_dir)._replace(telemetry=readings)
    tables.stream_readings_to_log(
        fleet, log, checkpoint or f"{log}/_checkpoint", interval=None
    ).awaitTermination()
    return spark.read.schema(LOG_SCHEMA).parquet(log)
