"""Replay a stored table through a streaming job, ordered by one of its columns."""

from collections import deque
from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wearwatch.operators.timeline import Timeline
from wearwatch.session import get_batch_bytes, estimate_source_bytes
from wearwatch.sources.scratch import new_scratch_path
from wearwatch.sources.tables import read_table
from wearwatch.sources.topics import (
    FolderTopic,
    compute_segment_boundaries,
    write_segments,
)

# Trigger interval for jobs that should process each segment as soon as it is published.
IMMEDIATE_TRIGGER_INTERVAL = 0.0


class Replay:
    """Publish a table's rows to a folder topic, one segment per micro-batch.

    Segment i holds the rows whose ``column`` is in the range (boundaries[i - 1], boundaries[i]].
    """

    def __init__(self, rows: DataFrame, column: str, boundaries: Sequence[int]):
        self.spark = rows.sparkSession
        folder = new_scratch_path(self.spark, "replay")
        self.topic = FolderTopic(f"{folder}/topic", rows.schema)
        self._waiting = deque(
            enumerate(write_segments(rows, column, boundaries, f"{folder}/waiting"))
        )

    def release(self) -> None:
        """Publish the next pending segment, if any."""
        if self._waiting:
            segment_number, path = self._waiting.popleft()
            self.topic.add_segment(self.spark, path, segment_number)

    def feed(
        self,
        query: StreamingQuery,
        before_segment: Callable[[int], object] = lambda segment_number: None,
    ) -> None:
        """Publish the remaining segments, waiting for the query to process each one, then stop the query."""
        try:
            while self._waiting:
                before_segment(self._waiting[0][0])
                self.release()
                query.processAllAvailable()
        finally:
            query.stop()


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    column: str,
    num_batches: int | None = None,
) -> Replay:
    """Replay an input table in micro-batches of roughly equal size.

    The default is one more batch than the table's size requires, so state is always carried between batches.
    """
    df = read_table(spark, data_dir, table_name)
    return Replay(
        df,
        column,
        compute_segment_boundaries(
            df,
            column,
            num_batches or ceil(estimate_source_bytes(df) / get_batch_bytes(spark)) + 1,
        ),
    )


def compute_median_boundary(rows: DataFrame, column: str) -> list[int]:
    """Return the exact lower median of a unique column, as a boundary after the first ceil(n / 2) rows."""
    ranked_df = Timeline.of(
        rows.selectExpr("0 AS feed", column), ["feed"], [column]
    ).rows
    return [
        row[column]
        for row in ranked_df.where("position = (length + 1) div 2").collect()
    ]
