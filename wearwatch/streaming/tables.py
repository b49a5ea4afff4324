"""Streaming sinks and queries that incrementally update stored tables."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wearwatch.operators.feed import newest_record
from wearwatch.operators.machine_log import to_log, flag_readings
from wearwatch.schema import RECORD_FIELDS
from wearwatch.sources.delivery_store import DeliveryStore
from wearwatch.sources.deltas import DeltaTables, MergeSpec
from wearwatch.sources.scratch import scratch_scope
from wearwatch.sources.tables import Fleet
from wearwatch.streaming.job import DEFAULT_INTERVAL, State, start_query


def pass_through(records: DataFrame, state: State) -> tuple[DataFrame, State]:
    """Return the records unchanged, for jobs whose only state is the table their sink maintains."""
    return records, {}


class LatestRecordTable:
    """A sink that upserts each batch into a table of the latest record per key. Only keys in the batch are written.

    An extra column, named by ``total``, aggregates ``value`` over all of a key's records with ``agg_func`` (sum or min).
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        total: str,
        agg_func: str,
        value: str,
    ):
        self._columns = (
            "msg_offset",
            *RECORD_FIELDS,
            "instant_ms",
            f"{value} AS {total}",
        )
        self._newest = partial(
            newest_record, keys=keys, totals={total: f"{agg_func}({total})"}
        )
        self.table = DeltaTables(spark, folder, rows=MergeSpec(keys, self._newest))

    def __call__(self, records: DataFrame, version_number: int) -> None:
        self.table.commit(
            {"rows": self._newest(records.selectExpr(*self._columns))}, version_number
        )


def open_latest_record_table(spark: SparkSession, folder: str) -> LatestRecordTable:
    """Open a table holding the latest record and the record count for each machine."""
    return LatestRecordTable(spark, folder, ["machine"], "n_records", "sum", "1L")


def open_archive_table(spark: SparkSession, folder: str) -> LatestRecordTable:
    """Open a table deduplicated by machine and millisecond, keeping the last record received and the first offset."""
    return LatestRecordTable(
        spark, folder, ["machine", "instant_ms"], "first_offset", "min", "msg_offset"
    )


def stream_readings_to_log(
    fleet: Fleet,
    log_path: str,
    checkpoint: str,
    interval: float | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Flag the fleet's streaming telemetry against its static tables and append it to ``log_path`` as Parquet."""
    writer = (
        to_log(flag_readings(fleet))
        .writeStream.format("parquet")
        .option("path", log_path)
    )
    return start_query(fleet.machines.sparkSession, writer, checkpoint, interval)


def ingest_deliveries(
    file_stream: DataFrame,
    read_whole_files: Callable[[DataFrame], DataFrame],
    store: DeliveryStore,
    checkpoint: str,
    interval: float | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Load the files listed in each micro-batch into ``store``. Its ledger makes batch retries idempotent."""

    def load_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope(store.spark):
            store.load(read_whole_files(batch_df))

    return start_query(
        store.spark,
        file_stream.writeStream.foreachBatch(load_batch),
        checkpoint,
        interval,
    )
