"""An incremental suffix index of a corpus, persisted across runs."""

import json

from pyspark.sql import DataFrame, SparkSession

from wearwatch.llm.corpus import shuffle_partitions, limit_batch_sizes, stored
from wearwatch.llm.suffix_index import LOCATION_SCHEMA, SuffixIndex, sample_suffixes
from wearwatch.sources import filesystem
from wearwatch.sources.scratch import scratch_scope
from wearwatch.sources.versions import VersionStore


class CorpusIndex:
    """A persistent suffix index that reads and indexes each batch of documents only once across runs.

    Each version holds a manifest of the levels and the matches of one batch, so an interrupted run leaves the index
    unchanged. Levels written by earlier runs are not deleted after a merge; the latest manifest lists the active ones.
    The bucket count is fixed to the first run's shuffle partition count. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, index_dir: str, min_length: int = 400):
        self._spark = spark
        self._folder = filesystem.qualify_path(spark, index_dir)
        self.min_length = min_length
        self._versions = VersionStore(spark, self._folder)
        manifest = {
            "min_length": min_length,
            "buckets": shuffle_partitions(spark),
            "names": [],
            "levels": [],
        }
        if latest := self._versions.latest():
            manifest = json.loads(
                filesystem.read_text(spark, f"{latest.path}/_listing.json")
            )
        if manifest["min_length"] != min_length:
            raise ValueError(
                f"{index_dir} indexes repeats of {manifest['min_length']} bytes, not of {min_length}"
            )
        self.names: list[str] = manifest["names"]
        self.arrays = SuffixIndex(
            spark, manifest["buckets"], self._folder, self._record_merge
        )
        for batches, level_name, schema in manifest["levels"]:
            self.arrays.attach(batches, f"{self._folder}/{level_name}", schema)

    def add(self, batch_name: str, docs: DataFrame) -> None:
        """Index a batch of documents. Do nothing if a batch with this name is already indexed."""
        if batch_name in self.names:
            return
        with scratch_scope(self._spark), limit_batch_sizes(self._spark):
            matches = self.arrays.add(stored(sample_suffixes(docs, self.min_length)))
            try:
                self._publish([*self.names, batch_name], matches=matches)
            except BaseException:
                # Roll back the new level: merging it would drop locations whose matches were never persisted.
                self.arrays.levels.pop()
                raise

    def matches(self) -> DataFrame:
        """Return the locations that have a long match, across all batches."""
        return self._versions.read_all(LOCATION_SCHEMA, "matches")

    def _record_merge(self) -> None:
        self._publish(self.names)

    def _publish(self, names: list[str], **tables: DataFrame) -> None:
        levels = [
            (batches, path.rsplit("/", 1)[1], df.schema.toDDL())
            for batches, df, path in self.arrays.levels
        ]
        manifest = {
            "min_length": self.min_length,
            "buckets": self.arrays.buckets,
            "names": names,
            "levels": levels,
        }
        with self._versions.publish(**tables) as version:
            filesystem.create_text(
                self._spark, f"{version.path}/_listing.json", json.dumps(manifest)
            )
        self.names = names
