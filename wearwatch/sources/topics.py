"""Keyed message topics backed by Kafka or by a folder of numbered Parquet segments.

Both produce rows of (msg_offset, received_at, msg_key, msg_value). Offsets only need to order messages
within each machine, so a Kafka topic may have any number of partitions if it is keyed by machine.
A topic's ``stream`` is rate-limited per trigger, and ``messages`` converts a micro-batch to message rows.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wearwatch.functions.times import from_epoch_micros
from wearwatch.operators.frames import with_columns
from wearwatch.operators.skew import measure_skew
from wearwatch.operators.timeline import Timeline
from wearwatch.schema import MESSAGE_SCHEMA
from wearwatch.session import get_batch_bytes, group_rows
from wearwatch.sources import filesystem
from wearwatch.sources.numbered import NumberedEntries
from wearwatch.sources.scratch import materialize
from wearwatch.sources.tables import read_parquet, write_parquet

_MESSAGE_COLUMNS = ("msg_offset", "received_at", "msg_key", "msg_value")
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Kafka producer settings: wait for all replicas, retry twice, and send in small timed batches.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "2",
    "kafka.batch.size": "16384",
    "kafka.linger.ms": "100",
    "kafka.buffer.memory": "33554432",
}

# Approximate size of a message in Parquet, so one byte limit gives similar batch sizes for both topic types.
_STORED_MESSAGE_BYTES = 64
_IS_LOG_APPEND_TIME = "timestampType = 1"


@dataclass(frozen=True)
class FolderTopic:
    """A file-based topic. Segments are published by atomic rename, so each is read in full and exactly once."""

    folder: str
    schema: StructType | str = MESSAGE_SCHEMA

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream new file paths. The trigger limit may split a segment, whose files are not ordered by offset."""
        filesystem.make_folder(spark, self.folder)
        reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
        return (
            reader.option("maxBytesPerTrigger", get_batch_bytes(spark))
            .load(self._entries(spark).pattern)
            .select("path")
        )

    def messages(self, spark: SparkSession, batch_df: DataFrame) -> DataFrame:
        """Read every segment whose first file is in this micro-batch, so no segment is split across batches."""
        batch_paths = {row.path for row in batch_df.collect()}
        segments = sorted({path.rsplit("/", 1)[0] for path in batch_paths})
        new_segments = [
            segment
            for segment in segments
            if filesystem.matching(spark, f"{segment}/[^_.]*")[0] in batch_paths
        ]
        return read_parquet(spark, self.schema, new_segments)

    def segments(self, spark: SparkSession, last: int | None = None) -> list[str]:
        return list(islice(self._entries(spark).newest_first(), last))[::-1]

    def read(self, spark: SparkSession, skipped_segments: int = 0) -> DataFrame:
        return read_parquet(spark, self.schema, self.segments(spark)[skipped_segments:])

    def add_segment(
        self, spark: SparkSession, staging_path: str, segment_number: int | None = None
    ) -> str:
        """Publish a staged table as segment ``segment_number`` (the next by default) and return its new path."""
        entries = self._entries(spark)
        if segment_number is None:
            segment_number = next(
                (
                    entries.number(latest_path) + 1
                    for latest_path in entries.newest_first()
                ),
                0,
            )
        filesystem.make_folder(spark, entries.path(segment_number).rsplit("/", 1)[0])
        filesystem.touch_files(spark, staging_path)
        filesystem.rename(spark, staging_path, entries.path(segment_number))
        return entries.path(segment_number)

    def write(
        self, messages: DataFrame, segment_number: int | None = None
    ) -> DataFrame:
        """Write the messages as segment ``segment_number`` unless it exists, and return the stored rows.

        Without a segment number, append the messages, split by offset into segments that each fit a micro-batch.
        """
        spark = messages.sparkSession
        if segment_number is not None and filesystem.exists(
            spark, path := self._entries(spark).path(segment_number)
        ):
            return read_parquet(spark, self.schema, [path])
        staging = filesystem.ManagedFolder(spark, f"{self.folder}/_draft-{uuid4().hex}")
        staged_df = materialize(
            messages.select(*_MESSAGE_COLUMNS), f"{staging.path}/whole"
        )
        num_segments = (
            ceil(
                filesystem.get_total_bytes(spark, staging.path) / get_batch_bytes(spark)
            )
            if segment_number is None
            else 1
        )
        if num_segments > 1:
            staging_paths = write_segments(
                staged_df,
                "msg_offset",
                compute_segment_boundaries(staged_df, "msg_offset", num_segments),
                f"{staging.path}/cut",
            )
            paths = [
                self.add_segment(spark, staging_path) for staging_path in staging_paths
            ]
        else:
            paths = [self.add_segment(spark, f"{staging.path}/whole", segment_number)]
        staging.remove()
        return read_parquet(spark, self.schema, paths)

    def _entries(self, spark: SparkSession) -> NumberedEntries:
        return NumberedEntries(spark, self.folder, "segment-")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, read from the earliest offset and written at least once. Requires Spark's Kafka connector."""

    brokers: str
    name: str

    def stream(self, spark: SparkSession) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": ceil(
                get_batch_bytes(spark) / _STORED_MESSAGE_BYTES
            ),
        }
        return from_kafka(spark.readStream.format("kafka").options(**options).load())

    def messages(self, spark: SparkSession, batch_df: DataFrame) -> DataFrame:
        return batch_df

    def write(
        self, messages: DataFrame, segment_number: int | None = None
    ) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            **PRODUCER_OPTIONS,
        }
        staged_df = materialize(messages.select(*_MESSAGE_COLUMNS))
        for chunk_df in to_kafka(staged_df):
            chunk_df.write.format("kafka").options(**options).save()
        return staged_df


Topic = FolderTopic | KafkaTopic


def open_topic(name: str, brokers: str | None = None) -> Topic:
    """Return a Kafka topic if brokers are given and the name is not a path, otherwise a folder topic."""
    return (
        KafkaTopic(brokers, name) if brokers and "/" not in name else FolderTopic(name)
    )


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the message schema.

    Kafka timestamps are set by the producer by default. In that case ``received_at`` is the batch start time.
    """
    arrival_expr = (
        f"unix_micros(if({_IS_LOG_APPEND_TIME}, timestamp, current_timestamp()))"
    )
    return df.selectExpr(
        "offset AS msg_offset",
        f"{from_epoch_micros(arrival_expr)} AS received_at",
        "string(key) AS msg_key",
        "string(value) AS msg_value",
    )


def to_kafka(messages: DataFrame) -> Iterator[DataFrame]:
    """Yield key/value DataFrames to write to Kafka sequentially.

    Kafka only preserves order per producer, so a single task sends each key's messages. Hot keys are instead split
    into consecutive ranges of bounded size, each sent after the previous one is acknowledged.
    """

    def partition_and_sort(df: DataFrame) -> DataFrame:
        sorted_df = df.repartition("msg_key").sortWithinPartitions(
            "msg_key", "msg_offset"
        )
        return sorted_df.selectExpr("msg_key AS key", "msg_value AS value")

    skew = measure_skew(messages, ["msg_key"])
    max_rows = group_rows(messages.sparkSession)
    if (non_skewed_df := skew.ordinary(messages)) is not None:
        yield partition_and_sort(non_skewed_df)
    if skew.hot_rows:
        timeline = Timeline.of_parts(
            None, skew.hot(messages), skew.hot_rows, ["msg_key"], ["msg_offset"]
        )
        ranked_df = materialize(timeline.rows)
        for start in range(0, ranked_df.selectExpr("max(length)").first()[0], max_rows):
            yield partition_and_sort(
                ranked_df.where(
                    f"position > {start} AND position <= {start + max_rows}"
                )
            )


def compute_segment_boundaries(
    df: DataFrame, column: str, num_segments: int
) -> list[int]:
    """Return approximate quantiles of ``column`` that split the rows into segments of similar size."""
    if num_segments < 2:
        return []
    probabilities = ", ".join(f"{i / num_segments}D" for i in range(1, num_segments))
    return (
        df.selectExpr(
            f"percentile_approx({column}, array({probabilities}), {50 * num_segments})"
        ).first()[0]
        or []
    )


def write_segments(
    df: DataFrame, column: str, boundaries: Sequence[int], folder: str
) -> list[str]:
    """Write one table per segment and return their paths. Segment i covers (boundaries[i - 1], boundaries[i]]."""
    write_parquet(
        with_columns(df, {"segment": _build_segment_index_expr(column, boundaries)}),
        folder,
        "segment",
    )
    paths = [
        f"{folder}/segment={segment_number}"
        for segment_number in range(len(boundaries) + 1)
    ]
    for path in paths:
        if not filesystem.exists(df.sparkSession, path):
            write_parquet(df.limit(0), path)
    return paths


def _build_segment_index_expr(
    column: str, boundaries: Sequence[int], start_index: int = 0
) -> str:
    """Build a SQL expression that finds a row's segment index by binary search over the boundaries."""
    if not boundaries:
        return str(start_index)
    mid = len(boundaries) // 2
    lower_expr = _build_segment_index_expr(column, boundaries[:mid], start_index)
    return f"if({column} <= {boundaries[mid]}, {lower_expr}, {_build_segment_index_expr(column, boundaries[mid + 1 :], start_index + mid + 1)})"
