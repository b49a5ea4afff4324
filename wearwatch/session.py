"""Spark session setup and the size thresholds that control how work is distributed."""

import pickle
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

GROUP_ROWS_KEY = "spark.wearwatch.groupRows"
BROADCAST_ROWS_KEY = "spark.wearwatch.broadcastRows"
FIT_ROWS_KEY = "spark.wearwatch.fitRows"
BATCH_BYTES_KEY = "spark.wearwatch.batchBytes"

_ROWS_PER_TASK = 2_000_000
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Performance settings that do not affect results. Only ``start_session`` applies them.
SQL_DEFAULTS = {
    # Whole-stage codegen over wide rows produces one huge method, which the JVM JIT-compiles late or never.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.maxFields": "24",
    # Limit Arrow batches by row count only. Any lower byte limit is checked after each row, which halves throughput.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
    "spark.sql.execution.arrow.maxRecordsPerBatch": "4096",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Readings are small in a shuffle but expensive to process afterwards, so even small partitions justify a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Cap partition discovery parallelism to avoid launching one task per machine folder.
    _LISTING_PARALLELISM_KEY: "64",
}


def start_session(app_name: str = "wearwatch") -> SparkSession:
    """Get the session configured by spark-submit or create a local one, applying defaults to unset SQL options."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    for option, value in SQL_DEFAULTS.items():
        if spark.conf.get(option, None) is None:
            spark.conf.set(option, value)
    return spark


@contextmanager
def listing_in_bulk(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply our default parallelism for listing per-machine folders, unless it is already configured."""
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is not None:
        yield
        return
    spark.conf.set(_LISTING_PARALLELISM_KEY, SQL_DEFAULTS[_LISTING_PARALLELISM_KEY])
    try:
        yield
    finally:
        spark.conf.unset(_LISTING_PARALLELISM_KEY)


def job(function: Callable) -> Callable:
    """Mark a function that takes a SparkSession as a job exposed by the CLI."""
    function.is_job = True
    return function


def group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key that a task processes at once; larger groups are split."""
    return int(spark.conf.get(GROUP_ROWS_KEY, "500000"))


def get_max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum number of lookup rows or tree nodes to broadcast; larger inputs are shuffled."""
    return int(spark.conf.get(BROADCAST_ROWS_KEY, "3000000"))


def get_max_fit_rows(spark: SparkSession) -> int:
    """Return the maximum training rows for fitting a tree in one task; larger nodes are aggregated across tasks."""
    return int(spark.conf.get(FIT_ROWS_KEY, "1000000"))


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the input file bytes per micro-batch, which defaults to 64 MB per core."""
    return int(
        spark.conf.get(
            BATCH_BYTES_KEY, str(64 * 2**20 * spark.sparkContext.defaultParallelism)
        )
    )


def compute_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count for ``row_count`` rows that uses every core and keeps each task short."""
    return max(spark.sparkContext.defaultParallelism, row_count // _ROWS_PER_TASK)


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate source file size from plan statistics without running a job. Unknown sources count as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


class _BroadcastPayload:
    """Serializes arrays as out-of-band pickle buffers, so that a worker never holds two copies."""

    def __init__(self, value):
        self._buffers = []
        self._pickled = cloudpickle.dumps(
            value, protocol=5, buffer_callback=self._buffers.append
        )

    def __reduce__(self):
        return partial(pickle.loads, buffers=self._buffers), (self._pickled,)


def broadcast_with_code(spark: SparkSession, value) -> Broadcast:
    """Broadcast a value together with its class definitions, which a plain broadcast omits."""
    return spark.sparkContext.broadcast(_BroadcastPayload(value))
