"""A folder-based model registry, where training publishes models and scoring looks them up by machine name.

Each training run publishes a numbered release: a single table of models keyed by machine name,
which avoids millions of small files for a large fleet. A release becomes visible only once it is
fully written. Models from other tools are placed directly in the folder, as text dumps named
``<machine>.model``, and are treated as release 0. Each machine uses the model from the latest
release that contains it; a row with null ``nodes`` is a tombstone that removes the model.

A release can also be a full snapshot of dump files in the ``current`` subfolder, for other tools and sites.
It supersedes all earlier releases. Characters that are invalid in file names are percent-encoded there.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wearwatch.models.dump import from_dump_files, to_dump_files
from wearwatch.operators.frames import union_all, with_columns
from wearwatch.schema import MODEL_SCHEMA, MODEL_SUFFIX, TABLE_SCHEMAS
from wearwatch.sources import filesystem
from wearwatch.sources.scratch import materialize
from wearwatch.sources.snapshots import (
    get_current_snapshot,
    new_snapshot,
    write_named_files,
)
from wearwatch.sources.tables import write_parquet
from wearwatch.sources.versions import VersionStore

log = logging.getLogger(__name__)

_HAS_MODEL = "nodes IS NOT NULL"
_RELEASE_FILE = "_RELEASE"

# Prefix a plus sign to names that Spark would otherwise skip as hidden files.
_ENCODED_MACHINE = "regexp_replace(replace(replace(url_encode(machine), '+', '%20'), '*', '%2A'), '^(?![^_.])', '+')"
_DECODED_MACHINE = "url_decode(trim(LEADING '+' FROM machine))"


def extract_models(files: DataFrame) -> DataFrame:
    """Convert (file_name, nodes) rows to (machine, nodes), ignoring files without the model suffix."""
    machine_expr = (
        f"substring(file_name, 1, length(file_name) - {len(MODEL_SUFFIX)}) AS machine"
    )
    return files.where(f"endswith(file_name, '{MODEL_SUFFIX}')").selectExpr(
        machine_expr, "nodes"
    )


def load_models(spark: SparkSession, location: str) -> DataFrame:
    """Load the current models from a model folder, or from a ``.parquet`` table with one file per row.

    If the folder is missing, log a warning, create it and return no models.
    """
    if not filesystem.exists(spark, location):
        log.warning(
            "The model folder %s does not exist. It is created empty, so nothing is scored.",
            location,
        )
        filesystem.make_folder(spark, location)
    if location.endswith(".parquet"):
        return extract_models(
            spark.read.schema(TABLE_SCHEMAS["model_files"]).parquet(location)
        )
    return ModelFolder(spark, location).models().drop("release")


class StagedRelease(NamedTuple):
    """An unpublished release, with its models read back from storage."""

    number: int
    path: str
    models: DataFrame

    def add_notes(self, metadata: DataFrame) -> None:
        """Write training metadata (machine, trained_on, test_error) to the release."""
        write_parquet(
            with_columns(metadata, {"release": f"{self.number}"}), f"{self.path}/notes"
        )


class ModelFolder:
    """Manages the releases and manually added model files in one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._releases = VersionStore(spark, path)

    def release_number(self) -> int:
        """Return the latest release number, or 0 if nothing has been published."""
        return max(self._releases.next_number() - 1, self._file_release())

    def models(self) -> DataFrame:
        """Return the current models as (machine, nodes, release)."""
        file_release = self._file_release()
        df = self._releases.read_all(f"{MODEL_SCHEMA}, release int", "models").where(
            f"release > {file_release}"
        )
        if file_release:
            snapshot = self._models_in(get_current_snapshot(self.spark, self.path))
            df = df.unionByName(
                with_columns(
                    snapshot,
                    {"machine": _DECODED_MACHINE, "release": f"{file_release}"},
                )
            )
        if self._has_dumps():
            df = df.unionByName(
                with_columns(self._models_in(self.path), {"release": "0"})
            )
        if self.release_number() + self._has_dumps() > max(file_release, 1):
            ranked = with_columns(
                df, {"age": "rank() OVER (PARTITION BY machine ORDER BY release DESC)"}
            )
            df = ranked.where("age = 1").drop("age")
        return df.where(_HAS_MODEL)

    def notes(self) -> DataFrame:
        """Return (machine, release, trained_on, test_error) for each current model, with nulls for missing metadata."""
        metadata = self._releases.read_all(
            "machine string, release int, trained_on bigint, test_error double", "notes"
        )
        return (
            self.models()
            .select("machine", "release")
            .distinct()
            .join(metadata, ["machine", "release"], "left")
        )

    @contextmanager
    def draft(
        self, models: DataFrame, replacing: DataFrame | None = None
    ) -> Iterator[StagedRelease]:
        """Stage the models as the next release, and publish it if the ``with`` block succeeds.

        Machines that are in ``replacing`` but not in ``models`` have their existing model removed.
        """
        number = self.release_number() + 1
        df = models.select("machine", "nodes")
        if replacing is not None and (number > 1 or self._has_dumps()):
            removed_machines = (
                replacing.select("machine").distinct().join(df, "machine", "left_anti")
            )
            df = union_all(
                [df, removed_machines.join(self.models(), "machine", "left_semi")]
            )
        with self._releases.publish(number) as version:
            materialized = materialize(
                with_columns(df, {"release": f"{number}"}), f"{version.path}/models"
            )
            yield StagedRelease(
                number, version.path, materialized.where(_HAS_MODEL).drop("release")
            )

    def publish(
        self, models: DataFrame, replacing: DataFrame | None = None
    ) -> DataFrame:
        """Publish a release immediately and return its models, read back from storage."""
        with self.draft(models, replacing) as staged:
            return staged.models

    def publish_files(self, models: DataFrame) -> DataFrame:
        """Publish a full snapshot with one file per model, and return the written (file_name, file_text) rows."""
        number = self.release_number() + 1
        with new_snapshot(self.spark, self.path) as staging_path:
            write_named_files(
                to_dump_files(with_columns(models, {"machine": _ENCODED_MACHINE})),
                staging_path,
            )
            filesystem.create_text(
                self.spark, f"{staging_path}/{_RELEASE_FILE}", str(number)
            )
        return self._files_in(get_current_snapshot(self.spark, self.path))

    def _file_release(self) -> int:
        snapshot_path = get_current_snapshot(self.spark, self.path)
        return (
            int(filesystem.read_text(self.spark, f"{snapshot_path}/{_RELEASE_FILE}"))
            if snapshot_path
            else 0
        )

    def _files_in(self, folder: str) -> DataFrame:
        files = self.spark.read.text(
            folder, wholetext=True, pathGlobFilter=f"*{MODEL_SUFFIX}"
        )
        name_expr = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"
        return files.selectExpr(name_expr, "value AS file_text")

    def _models_in(self, folder: str) -> DataFrame:
        return extract_models(from_dump_files(self._files_in(folder)))

    def _has_dumps(self) -> bool:
        return bool(
            filesystem.matching(self.spark, f"{self.path}/*{MODEL_SUFFIX}", last=1)
        )
