"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table outlives the executors that computed it, and later stages read only the columns
they need from it. Each application works in a subfolder of its own, removed when it exits.
"""

import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wearwatch.sources.filesystem import ManagedFolder, qualify_path
from wearwatch.sources.tables import write_parquet

_SCOPE_PROPERTY = "wearwatch.scratchScope"
_application_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _is_local_mode(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def require_shared_path(spark: SparkSession, path: str) -> None:
    """On a cluster, raise ValueError for a local file system path outside the configured shared folder."""
    if _is_local_mode(spark) or not (
        qualified_path := qualify_path(spark, path)
    ).startswith("file:"):
        return
    if not qualified_path.startswith(
        f"{qualify_path(spark, _get_shared_folder(spark))}/"
    ):
        raise ValueError(
            f"{qualified_path} is local to one machine: use a shared file system or spark.checkpoint.dir"
        )


def _get_application_folder(spark: SparkSession) -> str:
    shared_folder = _get_shared_folder(spark)
    cache_key = spark.sparkContext.applicationId, shared_folder
    with _lock:
        if cache_key not in _application_folders:
            folder = ManagedFolder(spark, f"{shared_folder}/wearwatch-{uuid4().hex}")
            folder.remove_at_exit()
            _application_folders[cache_key] = folder.path
        return _application_folders[cache_key]


def new_scratch_path(spark: SparkSession, prefix: str, scoped: bool = True) -> str:
    """Return a unique path that is cleaned up with the innermost scope, or on application exit if unscoped."""
    scope_path = (
        spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY) if scoped else None
    )
    return f"{scope_path or _get_application_folder(spark)}/{prefix}-{uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block when it exits."""
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    folder = ManagedFolder(spark, new_scratch_path(spark, "scope"))
    sc.setLocalProperty(_SCOPE_PROPERTY, folder.path)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)
        folder.remove()


def tidy(function: Callable) -> Callable:
    """Decorate a job to delete its scratch tables on return. The job's result must be a saved table."""

    @wraps(function)
    def wrapper(spark: SparkSession, *args, **kwargs):
        with scratch_scope(spark):
            return function(spark, *args, **kwargs)

    return wrapper


def materialize(
    df: DataFrame, path: str | None = None, row_group_bytes: int | None = None
) -> DataFrame:
    """Write the DataFrame to Parquet and read it back, so that it is computed only once."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "table")
    write_parquet(df, path, row_group_bytes=row_group_bytes)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_count(
    df: DataFrame, path: str | None = None
) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the row count, observed during the write to avoid an extra job."""
    observation = Observation()
    return (
        materialize(df.observe(observation, F.count("*").alias("rows")), path),
        observation.get["rows"],
    )
