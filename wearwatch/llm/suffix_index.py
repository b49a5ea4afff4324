"""An LSM-style index of sparse suffix arrays for finding long matches incrementally across document batches.

A full suffix array is several times larger than its text, so only *anchors* (minimizers) are indexed: each window of
``min_length`` bytes selects the position whose following bytes have the smallest hash. Identical windows select the
same anchor, so no repeated window is missed. Adjacent windows usually share an anchor, so only about 1 in 160 suffixes
is kept for 400-byte windows. Suffixes are sorted by their first ``prefix_length`` bytes, which always fit in the window.

Each level is a table bucketed and sorted by that prefix. Two levels can therefore be merge joined without a shuffle,
both for finding matches and for compaction.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearwatch.llm.chunks import unflatten_strings, chunks, flatten_strings
from wearwatch.llm.corpus import (
    PARQUET_OPTIONS,
    ROW_KEY,
    ROW_KEY_SQL,
    TEXT,
    freeing_shuffles,
    session_options,
    stored,
)
from wearwatch.sources.filesystem import ManagedFolder
from wearwatch.sources.scratch import new_scratch_path

# A suffix's start position and the run of consecutive windows that selected it.
LOCATION_COLUMNS = [*ROW_KEY, "position", "first_window", "windows"]
LOCATION_SCHEMA = (
    "key_hash long, key_id long, position int, first_window int, windows int"
)

_SUFFIX_SCHEMA = f"prefix binary, {LOCATION_SCHEMA}, matched boolean"
_CHUNK_BYTES = 8 * 2**20
_WINDOWS_PER_BATCH = 2**15
_SUFFIXES_PER_BATCH = 2**16
# Match rows are few and narrow, so writing one file per bucket and level would create many small files.
_BUCKETS_PER_MATCH_FILE = 4
# Without this, Spark ignores the bucket sort order and re-sorts both sides of a merge join in memory.
_SORTED_BUCKET_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": True}


def get_prefix_length(min_length: int) -> int:
    """Return the number of leading bytes two suffixes must share to count as a long match."""
    if min_length < 8:
        raise ValueError("repeats must be at least 8 bytes long")
    return max(min_length // 5, 8)


def _find_minimizers(
    data: np.ndarray, min_length: int, prefix_length: int
) -> np.ndarray:
    """Return each window's minimizer position, leftmost on ties. The sliding minimum doubles its span each step."""
    kmers = np.ndarray(len(data) - prefix_length + 1, "<u8", data, strides=(1,))
    hashes = kmers * np.uint64(0x9E3779B97F4A7C15) & np.uint64(0xFFFFFFFF00000000)
    keys = hashes | np.arange(len(kmers), dtype=np.uint64)
    span = 1
    num_candidates = min_length - prefix_length + 1
    while step := min(span, num_candidates - span):
        keys = np.minimum(keys[:-step], keys[step:])
        span = span + step
    return keys.astype(np.uint32)


def _iter_minimizer_runs(
    data: np.ndarray, offsets: np.ndarray, min_length: int, prefix_length: int
) -> Iterator[np.ndarray]:
    """Yield arrays of (text index, position, first window, window count), one row per minimizer run within a text."""
    text_boundaries = np.concatenate([offsets, offsets - min_length + 1])
    for start in range(0, len(data) - min_length + 1, _WINDOWS_PER_BATCH):
        minimizers = _find_minimizers(
            data[start : start + _WINDOWS_PER_BATCH + min_length - 1],
            min_length,
            prefix_length,
        )
        changes = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
        boundaries = np.union1d(
            changes, np.clip(text_boundaries - start, 0, len(minimizers))
        )
        first_window = start + boundaries[:-1]
        text_idx = np.searchsorted(offsets, first_window, side="right") - 1
        runs = np.stack(
            [
                text_idx,
                start + minimizers[boundaries[:-1]].astype(np.int64),
                first_window,
                np.diff(boundaries),
            ],
            axis=1,
        )
        yield runs[first_window + min_length <= offsets[text_idx + 1]]


def sample_suffixes(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the ``prefix``, location and ``matched`` flag of the suffix at each anchor.

    Each task sorts its suffixes in runs and flags adjacent duplicates as matched. Only the first keeps its prefix and
    enters the index, so a passage shuffles just one suffix per run regardless of how many copies it has.
    """
    prefix_length = get_prefix_length(min_length)

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, _CHUNK_BYTES):
            data, offsets = flatten_strings(chunk["text"])
            anchors = np.concatenate(
                [
                    np.zeros((0, 4), np.int64),
                    *_iter_minimizer_runs(data, offsets, min_length, prefix_length),
                ]
            )
            for start in range(0, len(anchors), _SUFFIXES_PER_BATCH):
                run = anchors[start : start + _SUFFIXES_PER_BATCH]
                prefixes = np.ndarray(
                    len(data) - prefix_length + 1,
                    f"S{prefix_length}",
                    data,
                    strides=(1,),
                )[run[:, 1]]
                order = np.argsort(prefixes, kind="stable")
                prefixes, (text_idx, position, first_window, num_windows) = (
                    prefixes[order],
                    run[order].T,
                )
                is_duplicate = np.append(False, prefixes[1:] == prefixes[:-1])
                prefix_array = unflatten_strings(
                    prefixes.view(np.uint8), prefix_length * np.arange(len(run) + 1)
                ).cast(pa.binary())
                yield pa.record_batch(
                    {
                        "prefix": prefix_array.take(
                            pa.array(np.arange(len(run)), mask=is_duplicate)
                        )
                    }
                    | {name: chunk[name].take(text_idx) for name in ROW_KEY}
                    | {
                        "position": (position - offsets[text_idx]).astype(np.int32),
                        "first_window": (first_window - offsets[text_idx]).astype(
                            np.int32
                        ),
                        "windows": num_windows.astype(np.int32),
                        "matched": is_duplicate | np.roll(is_duplicate, -1),
                    }
                )

    return docs.selectExpr(*ROW_KEY_SQL, f"{TEXT} AS text").mapInArrow(
        sort_runs, _SUFFIX_SCHEMA
    )


class IndexLevel(NamedTuple):
    """A suffix array covering one or more batches, stored as a bucketed ``table`` in ``folder``."""

    batches: int
    table: DataFrame
    folder: str

    @property
    def suffixes(self) -> DataFrame:
        """One row per ``prefix`` with its location (``place``, null once matched). Merged levels store only these."""
        if self.batches > 1:
            return self.table
        return self.table.where("is_first").select(
            "prefix",
            F.when(~F.col("matched"), F.struct(*LOCATION_COLUMNS)).alias("place"),
        )


def _merge_join(newer: IndexLevel, older: IndexLevel, how: str) -> DataFrame:
    older_suffixes = older.suffixes.toDF("other_prefix", "other_place")
    return newer.suffixes.hint("merge").join(
        older_suffixes, F.expr("prefix = other_prefix"), how
    )


class SuffixIndex:
    """An incremental index with levels of 1, 2, 4, ... batches. Each of n batches is rewritten only log n times.

    Tables are written to ``folder``, or to the shared scratch folder by default. After a merge, ``on_merge`` is called
    while the source levels still exist. They are then deleted if this instance wrote them.
    """

    def __init__(
        self,
        spark: SparkSession,
        buckets: int,
        folder: str | None = None,
        on_merge: Callable = lambda: None,
    ):
        self._spark = spark
        self._folder = folder
        self._on_merge = on_merge
        self._own_folders: dict[str, ManagedFolder] = {}
        self.buckets = min(
            buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        )
        self.levels: list[IndexLevel] = []

    def add(self, suffixes: DataFrame) -> DataFrame:
        """Index a batch from ``sample_suffixes`` and return the locations of the resulting long matches, in this batch
        or earlier ones. A location may be returned again for a later batch."""
        self._merge_equal_levels()
        prefix_window = Window.partitionBy("prefix").orderBy("prefix")
        is_first = F.lag("matched").over(prefix_window).isNull()
        is_last = F.lead("matched").over(prefix_window).isNull()
        partitioned = suffixes.where("prefix IS NOT NULL").repartition(
            self.buckets, "prefix"
        )
        is_matched = F.col("matched") | ~is_first | ~is_last
        new_level = self._write(
            1,
            partitioned.select(
                "prefix",
                *LOCATION_COLUMNS,
                is_first.alias("is_first"),
                is_matched.alias("matched"),
            ),
        )
        matches = [
            suffixes.where("prefix IS NULL").select(*LOCATION_COLUMNS),
            new_level.table.where("matched").select(*LOCATION_COLUMNS),
        ]
        for level in self.levels:
            joined = _merge_join(new_level, level, "inner")
            matches.append(
                joined.selectExpr("inline(array_compact(array(place, other_place)))")
            )
        num_files = max(
            self.buckets // _BUCKETS_PER_MATCH_FILE,
            self._spark.sparkContext.defaultParallelism,
        )
        with session_options(self._spark, _SORTED_BUCKET_SCAN_CONF):
            match_locations = stored(
                reduce(DataFrame.unionByName, matches).coalesce(num_files)
            )
        self.levels.append(new_level)
        return match_locations

    def attach(self, num_batches: int, folder: str, schema: str) -> None:
        """Attach a level written by an earlier index with the same bucket count. Attach levels oldest first."""
        table_name = _generate_table_name()
        bucket_spec = (
            f"CLUSTERED BY (prefix) SORTED BY (prefix) INTO {self.buckets} BUCKETS"
        )
        self._spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_spec} LOCATION ?",
            [f"{folder}/level"],
        )
        self.levels.append(IndexLevel(num_batches, self._detached(table_name), folder))

    def close(self) -> None:
        """Delete the levels written by this instance. Matches returned by ``add`` remain readable."""
        self.levels.clear()
        self._remove_unused()

    def _merge_equal_levels(self) -> None:
        """Compact levels with equal batch counts. Deferred until the next batch to avoid a needless final merge."""
        while (
            len(self.levels) > 1 and self.levels[-1].batches == self.levels[-2].batches
        ):
            older, newer = self.levels[-2:]
            merged = _merge_join(newer, older, "full").selectExpr(
                "coalesce(prefix, other_prefix) AS prefix",
                "CASE WHEN other_prefix IS NULL THEN place WHEN prefix IS NULL THEN other_place END AS place",
            )
            with session_options(self._spark, _SORTED_BUCKET_SCAN_CONF):
                self.levels[-2:] = [self._write(2 * newer.batches, merged)]
            self._on_merge()
            self._remove_unused()

    def _remove_unused(self) -> None:
        for path in self._own_folders.keys() - {level.folder for level in self.levels}:
            self._own_folders.pop(path).remove()

    def _write(self, num_batches: int, df: DataFrame) -> IndexLevel:
        table_name = _generate_table_name()
        folder = (
            f"{self._folder}/{table_name}"
            if self._folder
            else new_scratch_path(self._spark, "suffixes")
        )
        self._own_folders[folder] = ManagedFolder(self._spark, folder)
        writer = (
            df.write.bucketBy(self.buckets, "prefix")
            .sortBy("prefix")
            .options(**PARQUET_OPTIONS)
        )
        with freeing_shuffles(self._spark):
            writer.saveAsTable(table_name, "parquet", path=f"{folder}/level")
        return IndexLevel(num_batches, self._detached(table_name), folder)

    def _detached(self, table_name: str) -> DataFrame:
        """Load a table and drop the catalog entry that bucketing requires. The DataFrame keeps its files and layout."""
        try:
            return self._spark.table(table_name)
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")


def _generate_table_name() -> str:
    return f"suffix_level_{uuid4().hex}"
