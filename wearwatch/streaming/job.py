"""Run a step function over every micro-batch of a topic, with per-machine state that survives restarts.

Spark's keyed state sends all rows for a key to one task, so one high-volume machine would bottleneck
the whole job. Here a step is an ordinary batch transformation of the new records and a few state
tables. It can use timelines, which split a hot key across tasks, and it shares its code with the
offline features.

State rows are upserted into a table in the checkpoint. A batch only reads and replaces the state of
*active* machines: those that sent a record or have a state row whose ``due_at`` the job's clock has reached.

Every write is keyed by the batch's version number and the state is committed last. An interrupted
batch is therefore retried from the same state and skips the writes it already completed.
"""

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wearwatch.functions.times import SECOND
from wearwatch.operators.frames import repartition_small_input, union_all, with_columns
from wearwatch.operators.messages import (
    decode_messages,
    encode_records,
    get_invalid_messages,
    parse_messages,
    get_valid_records,
)
from wearwatch.operators.skew import SkewProfile, Lookup, measure_skew
from wearwatch.schema import MESSAGE_SCHEMA
from wearwatch.session import group_rows, run_concurrently
from wearwatch.sources.deltas import DeltaTables, MergeSpec
from wearwatch.sources.scratch import (
    materialize_with_count,
    require_shared_path,
    new_scratch_path,
    scratch_scope,
)
from wearwatch.sources.tables import empty_table, write_parquet
from wearwatch.sources.topics import Topic
from wearwatch.sources.versions import VersionStore

DEFAULT_INTERVAL = 4.0

_QUARANTINE_SCHEMA = (
    "msg_offset bigint, msg_key string, msg_value string, reason string"
)

# Maps names to small JSON values or DataFrames with a ``machine`` column. The job adds ``clock`` (microseconds),
# ``is_last`` (true once the feed has ended) and ``heat`` (the skew profile of the new and state rows by machine).
State = dict[str, object]
Step = Callable[[DataFrame, State], tuple[DataFrame, State]]
Sink = Callable[[DataFrame, int], None]


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    interval: float | None,
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` seconds or, if None, processes the backlog and stops."""
    require_shared_path(spark, checkpoint)
    trigger = (
        {"availableNow": True}
        if interval is None
        else {"processingTime": f"{interval:.3f} seconds"}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def _filter_latest_commit(kept: DataFrame) -> DataFrame:
    ranked_df = with_columns(
        kept, {"_age": "rank() OVER (PARTITION BY machine ORDER BY _commit DESC)"}
    )
    return ranked_df.where("_age = 1").drop("_age")


@dataclass
class LiveJob:
    """Decode a topic, transform the records with ``step`` and write the results to ``sink``.

    Invalid messages and records matching the ``too_late`` predicate go to the ``quarantine`` folder, which is
    inside the checkpoint by default. With ``strict``, an invalid message fails the job instead.

    With ``heartbeat``, batches also run while the source is idle, and the job's clock advances. Messages cannot
    move this clock. It only counts time during which the job would have seen a message, so neither downtime nor
    a backlog makes a machine appear to have stopped reporting.
    """

    spark: SparkSession
    source: Topic
    checkpoint: str
    step: Step
    sink: Sink
    quarantine: str | None = None
    strict: bool = False
    too_late: str | None = None
    heartbeat: bool = False

    def __post_init__(self):
        require_shared_path(self.spark, self.checkpoint)
        merge_spec = MergeSpec(
            ["machine"], _filter_latest_commit, is_marker="kind IS NULL"
        )
        self.kept = DeltaTables(self.spark, f"{self.checkpoint}/state", rows=merge_spec)
        self._quarantine = VersionStore(
            self.spark, self.quarantine or f"{self.checkpoint}/quarantine"
        )
        self._first_number = self._find_first_number()

    def start(self, interval: float | None = DEFAULT_INTERVAL) -> StreamingQuery:
        stream = self.source.stream(self.spark)
        if self.heartbeat:
            # Spark logs each batch's timestamp, so a retried batch sees the same time.
            heartbeats = (
                self.spark.readStream.format("rate-micro-batch")
                .options(rowsPerBatch=1, numPartitions=1)
                .load()
            )
            stream = union_all(
                [
                    stream,
                    heartbeats.selectExpr("unix_micros(current_timestamp()) AS beat"),
                ]
            )
        writer = stream.writeStream.foreachBatch(
            partial(self._process, round((interval or 0) * SECOND))
        )
        return start_query(self.spark, writer, f"{self.checkpoint}/query", interval)

    def close(self) -> None:
        """Fire all pending timers. Call this after the feed has ended and the query has stopped.

        Micro-batches use even version numbers, leaving the odd number after the last batch for this final flush.
        """
        latest = self.kept.versions.latest()
        if self._has_timers() and latest.number % 2 == 0:
            with scratch_scope(self.spark):
                empty_df = decode_messages(empty_table(self.spark, MESSAGE_SCHEMA))
                self._advance(
                    empty_df,
                    0,
                    latest.number + 1,
                    self.kept.notes() | {"is_last": True},
                )

    def state(self) -> State:
        """Return the state tables for all machines as of the last committed batch."""
        return _unpack_state(self.kept.read()) if self.kept.has() else {}

    def quarantined(self) -> DataFrame:
        return self._quarantine.read_all(_QUARANTINE_SCHEMA)

    def _find_first_number(self) -> int:
        """Get or create the initial version number, derived from the checkpoint's creation time.

        This prevents a job with a new checkpoint from mistaking an earlier job's output for its own batches.
        """
        origin_store = VersionStore(self.spark, f"{self.checkpoint}/origin")
        if not origin_store.latest():
            with origin_store.publish(2 * int(time.time() * 1000)):
                pass
        return origin_store.latest().number

    def _process(
        self, interval_micros: int, batch_df: DataFrame, batch_id: int
    ) -> None:
        version_number = self._first_number + 2 * batch_id
        if self.kept.versions.has(version_number):
            return
        with scratch_scope(self.spark):
            source_df = (
                batch_df.where("beat IS NULL").drop("beat")
                if self.heartbeat
                else batch_df
            )
            (records, message_count, rejected_dfs), metadata = run_concurrently(
                self.spark,
                lambda: self._decode(self.source.messages(self.spark, source_df)),
                lambda: self._advance_clock(batch_df, interval_micros),
            )
            quarantine_writes = (
                [
                    partial(
                        self._quarantine.append_once,
                        version_number,
                        union_all(rejected_dfs),
                    )
                ]
                if rejected_dfs
                else []
            )
            self._advance(
                records, message_count, version_number, metadata, *quarantine_writes
            )

    def _advance_clock(self, batch_df: DataFrame, interval_micros: int) -> State:
        """Return the state metadata, advancing the clock by the time since the last heartbeat if enabled.

        Only an empty batch proves that nothing was sent since the previous one. Any other batch may be part of a
        backlog, so it advances the clock by at most one trigger interval.
        """
        metadata = {"clock": 0} | self.kept.notes() | {"is_last": False}
        if not self.heartbeat:
            return metadata
        heartbeat_ts, input_count = batch_df.selectExpr(
            "max(beat)", "count_if(beat IS NULL)"
        ).first()
        elapsed = max(heartbeat_ts - metadata.get("beat", heartbeat_ts), 0)
        return metadata | {
            "beat": heartbeat_ts,
            "clock": metadata["clock"]
            + (min(elapsed, interval_micros) if input_count else elapsed),
        }

    def _decode(self, messages: DataFrame) -> tuple[DataFrame, int, list[DataFrame]]:
        """Return a batch's accepted records, its total message count and the DataFrames to quarantine.

        The batch is parsed once and materialized, then read back in the job's own session rather than the
        query's restricted clone.
        """
        parsed_df = parse_messages(repartition_small_input(messages, "msg_offset"))
        path = new_scratch_path(self.spark, "batch")
        quality_exprs = (
            "bool_or(NOT valid) AS invalid",
            f"bool_or(valid AND ({self.too_late or 'false'})) AS late",
        )
        write_parquet(
            parsed_df.observe(
                metrics := Observation(),
                F.count("*").alias("count"),
                *map(F.expr, quality_exprs),
            ),
            path,
        )
        parsed_df = self.spark.read.schema(parsed_df.schema).parquet(path)
        records = get_valid_records(parsed_df)
        rejected_dfs = (
            [get_invalid_messages(parsed_df)] if metrics.get["invalid"] else []
        )
        if self.strict and rejected_dfs:
            first_invalid = rejected_dfs[0].orderBy("msg_offset").first()
            raise ValueError(
                f"invalid message at offset {first_invalid.msg_offset}: {first_invalid.reason}"
            )
        if metrics.get["late"]:
            late_df = encode_records(records.where(self.too_late))
            records = records.where(f"NOT ({self.too_late})")
            rejected_dfs.append(
                late_df.selectExpr(
                    "msg_offset", "msg_key", "msg_value", "'late' AS reason"
                )
            )
        return records, metrics.get["count"], rejected_dfs

    def _advance(
        self,
        records: DataFrame,
        row_count: int,
        version_number: int,
        metadata: State,
        *other_writes: Callable,
    ) -> None:
        active_machines = self._awake(records, metadata)
        if not active_machines.size and self.kept.versions.latest():
            self.kept.commit({}, version_number, metadata, other_writes)
            return
        tables, machines = {}, records.select("machine")
        if self.kept.has():
            state_df, state_count = materialize_with_count(
                _filter_latest_commit(
                    active_machines.join(self.kept.unresolved(), "left_semi")
                )
            )
            tables, machines, row_count = (
                _unpack_state(state_df),
                machines.union(state_df.select("machine")),
                row_count + state_count,
            )
        # The total row count, collected during the writes, is an upper bound on any one machine's row count.
        skew = (
            measure_skew(machines, ["machine"])
            if row_count > group_rows(self.spark)
            else SkewProfile(0)
        )
        results, new_state = self.step(records, metadata | tables | {"heat": skew})
        tables = {
            name: value
            for name, value in new_state.items()
            if isinstance(value, DataFrame)
        }
        metadata |= {
            name: value for name, value in new_state.items() if name not in tables
        }
        changes = {"rows": _pack_state(tables, active_machines.table)} if tables else {}
        self.kept.commit(
            changes,
            version_number,
            metadata,
            [partial(self.sink, results, version_number), *other_writes],
        )

    def _has_timers(self) -> bool:
        return "due_at" in self.kept.columns()

    def _awake(self, records: DataFrame, metadata: State) -> Lookup:
        """Return the active machines: those with new records or expired timers.

        A superseded row may also activate its machine. This is harmless and cheaper than resolving the whole table.
        """
        machines = records.select("machine")
        if self._has_timers():
            timers_df = self.kept.unresolved().where(
                f"due_at > {self.kept.notes()['clock']}"
            )
            timers_df = (
                timers_df
                if metadata["is_last"]
                else timers_df.where(f"due_at <= {metadata['clock']}")
            )
            machines = machines.union(timers_df.select("machine"))
        return Lookup(machines.distinct(), ["machine"])


def _pack_state(tables: dict[str, DataFrame], machines: DataFrame) -> DataFrame:
    """Union the state tables into one DataFrame, with a struct column per table.

    A tombstone row per machine supersedes its previous rows even if it has no new state.
    """
    packed_dfs = [machines]
    for name, df in tables.items():
        timer_columns = [column for column in df.columns if column == "due_at"]
        fields = ", ".join(
            column for column in df.columns if column not in ("machine", "due_at")
        )
        packed_dfs.append(
            df.selectExpr(
                "machine",
                f"'{name}' AS kind",
                *timer_columns,
                f"struct({fields}) AS {name}",
            )
        )
    return union_all(packed_dfs)


def _unpack_state(kept: DataFrame) -> dict[str, DataFrame]:
    table_names = [name for name, dtype in kept.dtypes if dtype.startswith("struct")]
    return {
        name: kept.where(f"kind = '{name}'").select("machine", f"{name}.*")
        for name in table_names
    }
