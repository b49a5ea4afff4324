"""Merge-on-read tables: each commit appends a delta, so write cost is proportional to the size of the change.

A commit periodically compacts the latest deltas into its own. Compaction extends to an older delta only if it is no
larger than the newer ones combined, so a large table is rewritten only after a similar volume has been appended.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wearwatch.operators.frames import union_all, with_columns
from wearwatch.operators.skew import Lookup
from wearwatch.session import run_concurrently
from wearwatch.sources import filesystem
from wearwatch.sources.tables import read_parquet, write_parquet
from wearwatch.sources.versions import VersionStore

# Maximum number of deltas that a reader has to merge.
_MOST_DELTAS = 8
# Retain a compacted delta for this many commits, since readers may still be scanning it.
_GRACE_COMMITS = 10

_FILE_COMMIT_EXPR = (
    "bigint(substring(substring_index(_metadata.file_path, '/', -3), 2, 13))"
)


class MergeSpec(NamedTuple):
    """Defines how a table's deltas are merged.

    ``resolve`` merges the rows that share ``keys`` across any range of consecutive commits, and can order them by the
    ``_commit`` column. Without it, the table is append-only. Rows matching the ``is_marker`` predicate, such as
    tombstones, modify older rows and are not part of the table themselves.
    """

    keys: Sequence[str] = ()
    resolve: Callable[[DataFrame], DataFrame] | None = None
    is_marker: str = "false"


class DeltaTables:
    """Named tables in one folder that are committed together, along with commit metadata (``notes``)."""

    def __init__(self, spark: SparkSession, folder: str, **merges: MergeSpec):
        self.spark = spark
        self.versions = VersionStore(spark, folder)
        self._merges = merges
        self._unused_for: dict[filesystem.ManagedFolder, int] = {}

    def has(self, name: str = "rows") -> bool:
        return name in self._listing()["schemas"]

    def columns(self, name: str = "rows") -> list[str]:
        """Return a table's column names, or an empty list before its first commit."""
        return [
            field["name"]
            for field in self._listing()["schemas"].get(name, {"fields": []})["fields"]
        ]

    def notes(self) -> dict:
        """Return the metadata stored with the latest commit."""
        return self._listing()["notes"]

    def read(self, name: str = "rows") -> DataFrame:
        """Read the current rows. If the changed keys can be broadcast, unchanged rows are read without a shuffle."""
        spec = self._merges[name]
        manifest = self._listing()
        deltas = [delta for delta in manifest["deltas"] if name in delta["tables"]]
        df = self._rows_in(name, manifest, deltas)
        if spec.resolve and len(deltas) > 1:
            base_df = self._rows_in(name, manifest, deltas[:1])
            changes_df = self._rows_in(name, manifest, deltas[1:])
            changed_keys = Lookup(changes_df.select(*spec.keys).distinct(), spec.keys)
            if changed_keys.is_broadcast:
                resolved_df = spec.resolve(
                    changes_df.unionByName(changed_keys.join(base_df, "left_semi"))
                )
                df = union_all([resolved_df, changed_keys.join(base_df, "left_anti")])
            else:
                df = spec.resolve(df)
        return df.where(f"NOT ({spec.is_marker})").select(
            *StructType.fromJson(manifest["schemas"][name]).names
        )

    def unresolved(self, name: str = "rows") -> DataFrame:
        """Return the unmerged rows of all deltas with their ``_commit``, so callers can resolve only selected keys."""
        manifest = self._listing()
        return self._rows_in(name, manifest, manifest["deltas"])

    def create_if_absent(self, build: Callable[[], DataFrame]) -> None:
        if not self.has():
            self.commit({"rows": build()})

    def commit(
        self,
        changes: Mapping[str, DataFrame],
        commit_id: int | None = None,
        notes: Mapping | None = None,
        concurrent_actions: Sequence[Callable] = (),
    ) -> None:
        """Append rows to the given tables. The commit is idempotent if ``commit_id`` is provided.
        ``concurrent_actions`` run in parallel with the writes, and nothing is committed unless they also succeed.
        """
        if commit_id is not None and self.versions.has(commit_id):
            return
        commit_id, manifest = commit_id or self.versions.next_number(), self._listing()
        compaction_start = (
            _find_compaction_start([delta["bytes"] for delta in manifest["deltas"]])
            if changes
            else _MOST_DELTAS
        )
        deltas = manifest["deltas"][:compaction_start]
        deltas_to_compact = manifest["deltas"][compaction_start:]
        tables = dict(changes)
        for name in {name for delta in deltas_to_compact for name in delta["tables"]}:
            changes_df = (
                with_columns(changes[name], {"_commit": f"{commit_id}L"})
                if name in changes
                else None
            )
            spec, df = self._merges[name], union_all(
                [self._rows_in(name, manifest, deltas_to_compact), changes_df]
            )
            resolved_df = (spec.resolve(df) if spec.resolve else df).select(
                *df.drop("_commit").columns
            )
            tables[name] = (
                resolved_df if deltas else resolved_df.where(f"NOT ({spec.is_marker})")
            )
        schemas = manifest["schemas"] | {
            name: df.schema.jsonValue() for name, df in tables.items()
        }
        with self.versions.publish(commit_id) as version:
            writes = (
                partial(write_parquet, df, f"{version.path}/{name}")
                for name, df in tables.items()
            )
            run_concurrently(self.spark, *writes, *concurrent_actions)
            if tables:
                size_bytes = filesystem.get_total_bytes(self.spark, version.path)
                deltas.append(
                    {
                        "version": version.name,
                        "bytes": size_bytes,
                        "tables": list(tables),
                    }
                )
            manifest = {"deltas": deltas, "schemas": schemas, "notes": notes or {}}
            filesystem.create_text(
                self.spark, f"{version.path}/_listing.json", json.dumps(manifest)
            )
        self._retire({delta["version"] for delta in deltas})
        self._unused_for[version] = 0

    def _listing(self) -> dict:
        if latest := self.versions.latest():
            return json.loads(
                filesystem.read_text(self.spark, f"{latest.path}/_listing.json")
            )
        return {"deltas": [], "schemas": {}, "notes": {}}

    def _rows_in(self, name: str, manifest: dict, deltas: Sequence[dict]) -> DataFrame:
        if name not in manifest["schemas"]:
            raise FileNotFoundError(
                f"no table has been stored in {self.versions.folder}"
            )
        paths = [
            f"{self.versions.folder}/{delta['version']}/{name}"
            for delta in deltas
            if name in delta["tables"]
        ]
        df = read_parquet(
            self.spark, StructType.fromJson(manifest["schemas"][name]), paths
        )
        return with_columns(df, {"_commit": _FILE_COMMIT_EXPR if paths else "0L"})

    def _retire(self, active_versions: set[str]) -> None:
        """Delete superseded versions written by this instance once their grace period has expired."""
        for version in [
            tracked
            for tracked in self._unused_for
            if tracked.name not in active_versions
        ]:
            self._unused_for[version] += 1
            if self._unused_for[version] > _GRACE_COMMITS:
                self.versions.withdraw(version)
                del self._unused_for[version]


def _find_compaction_start(sizes: Sequence[int]) -> int:
    """Return the index of the first delta to compact, or ``len(sizes)`` if the delta limit has not been reached."""
    if len(sizes) < _MOST_DELTAS:
        return len(sizes)
    eligible_indices = (
        index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
    )
    return next(eligible_indices, len(sizes) - 1)
