"""Versioned outputs with atomic commits.

An output folder holds numbered versions such as ``v0000000000003-5f2c91ab``. A version is committed once
a marker with the same name exists under ``_commits``, so an interrupted job never exposes partial output and
can safely be restarted. Nothing is overwritten or renamed, which also suits object stores. Each folder
supports one writer at a time.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import islice
from typing import NamedTuple
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wearwatch.sources import filesystem
from wearwatch.sources.numbered import NumberedEntries
from wearwatch.sources.scratch import materialize, new_scratch_path
from wearwatch.sources.tables import read_parquet, write_parquet


class Version(NamedTuple):
    number: int
    path: str


class VersionStore:
    """Manage the committed versions in one output folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._markers = NumberedEntries(spark, f"{folder}/_commits", "v")
        self._own_markers: WeakKeyDictionary[
            filesystem.ManagedFolder, filesystem.ManagedFolder
        ] = WeakKeyDictionary()

    def committed(self, last: int | None = None) -> list[Version]:
        """Return committed versions from oldest to newest, optionally limited to the ``last`` most recent."""
        markers = reversed(list(islice(self._markers.newest_first(), last)))
        return [
            Version(
                self._markers.number(path), f"{self.folder}/{path.rsplit('/', 1)[1]}"
            )
            for path in markers
        ]

    def latest(self) -> Version | None:
        return next(iter(self.committed(last=1)), None)

    def has(self, version_number: int) -> bool:
        return bool(
            filesystem.matching(self.spark, f"{self._markers.path(version_number)}-*")
        )

    def next_number(self) -> int:
        latest = self.latest()
        return latest.number + 1 if latest else 1

    @contextmanager
    def publish(
        self, version_number: int | None = None, **attachments: DataFrame
    ) -> Iterator[filesystem.ManagedFolder]:
        """Yield an empty version folder. If the block succeeds, write the attached tables and commit the version."""
        version_number = (
            self.next_number() if version_number is None else version_number
        )
        attempt_id = uuid4().hex[:8]
        folder = filesystem.ManagedFolder(
            self.spark, f"{self.folder}/v{version_number:013d}-{attempt_id}"
        )
        yield folder
        for name, attachment in attachments.items():
            write_parquet(attachment, f"{folder.path}/{name}")
        self._own_markers[folder] = filesystem.ManagedFolder(
            self.spark, f"{self._markers.path(version_number)}-{attempt_id}"
        )

    def withdraw(self, version: filesystem.ManagedFolder) -> None:
        """Delete a version published by this instance."""
        self._own_markers.pop(version).remove()
        version.remove()

    def attachment(self, name: str, schema: str) -> DataFrame | None:
        """Read a table attached to the latest version, or return None if it does not exist."""
        latest = self.latest()
        paths = (
            filesystem.matching(self.spark, f"{latest.path}/{name}") if latest else []
        )
        return read_parquet(self.spark, schema, paths) if paths else None

    def append_once(self, version_number: int, rows: DataFrame) -> None:
        """Write the rows as the given version. Idempotent: does nothing if that version is already committed."""
        if not self.has(version_number):
            with self.publish(version_number) as version:
                write_parquet(rows, f"{version.path}/rows")

    def read_all(
        self, schema: StructType | str | None = None, table_glob: str = "rows"
    ) -> DataFrame:
        """Read the subfolders matching ``table_glob`` across all committed versions.

        If no schema is given, at least one version must exist to infer it from.
        """
        committed_names = {
            version.path.rsplit("/", 1)[1] for version in self.committed()
        }
        candidate_paths = filesystem.matching(
            self.spark, f"{self.folder}/v[0-9]*-*/{table_glob}"
        )
        paths = [
            path
            for path in candidate_paths
            if path.split("/")[-2 - table_glob.count("/")] in committed_names
        ]
        return (
            read_parquet(self.spark, schema, paths)
            if schema
            else self.spark.read.parquet(*paths)
        )


def save_table(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Commit the rows as the latest version of an output folder (scratch by default) and read them back."""
    spark = rows.sparkSession
    with VersionStore(
        spark, folder or new_scratch_path(spark, "output", scoped=False)
    ).publish() as version:
        return materialize(rows, f"{version.path}/rows")


def load_table(spark: SparkSession, folder: str) -> DataFrame | None:
    """Read the latest version of an output folder, or return None if it has no committed version."""
    latest = VersionStore(spark, folder).latest()
    return spark.read.parquet(f"{latest.path}/rows") if latest else None


def save_if_changed(rows: DataFrame, folder: str) -> DataFrame:
    """Like ``save_table``, but skip the write if the latest version has the same rows, ignoring order."""

    def compute_checksum(df: DataFrame) -> tuple:
        hash_inputs = ", ".join(f"{column}, {column} IS NULL" for column in df.columns)
        return df.selectExpr(
            "count(1)", f"sum(cast(xxhash64({hash_inputs}) AS decimal(38)))"
        ).first()

    existing_df = load_table(rows.sparkSession, folder)
    if existing_df is not None and compute_checksum(existing_df) == compute_checksum(
        rows
    ):
        return existing_df
    return save_table(rows, folder)
