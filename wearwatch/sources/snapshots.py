"""Snapshot outputs for external tools, with the latest published at the stable path ``<folder>/current``."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from wearwatch.sources import filesystem
from wearwatch.sources.scratch import require_shared_path


def get_current_snapshot(spark: SparkSession, folder: str) -> str | None:
    return path if filesystem.exists(spark, path := f"{folder}/current") else None


@contextmanager
def new_snapshot(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield an empty, hidden staging folder that replaces the current snapshot if the block succeeds.

    The library never deletes output from earlier runs, so the previous snapshot is archived under ``_superseded``,
    which readers ignore.
    """
    staging_folder = filesystem.ManagedFolder(spark, f"{folder}/_draft-{uuid4().hex}")
    try:
        yield staging_folder.path
        if previous_path := get_current_snapshot(spark, folder):
            filesystem.make_folder(spark, f"{folder}/_superseded")
            filesystem.rename(
                spark,
                previous_path,
                f"{folder}/_superseded/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}",
            )
        filesystem.rename(spark, staging_folder.path, f"{folder}/current")
    finally:
        staging_folder.remove()


def write_named_files(files_df: DataFrame, folder: str) -> None:
    """Write each (file_name, file_text) row as a file on the executors, since Spark's writers cannot set file names.

    Each file is written to a temporary path and renamed once complete, so task retries are safe.
    """
    spark = files_df.sparkSession
    require_shared_path(spark, folder)
    folder_uri = quote(filesystem.qualify_path(spark, folder), safe=":/@").replace(
        "s3a://", "s3://", 1
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(folder_uri)
        for batch in batches:
            for name, text in zip(batch["file_name"].to_pylist(), batch["file_text"]):
                with fs.open_output_stream(
                    temp_path := f"{path}/_partial-{uuid4().hex}"
                ) as stream:
                    stream.write(text.as_buffer())
                fs.move(temp_path, f"{path}/{name}")
            yield batch.select(["file_name"])

    files_df.mapInArrow(write_partition, "file_name string").write.format("noop").mode(
        "append"
    ).save()
