"""Exact substring deduplication: remove every long passage that occurs more than once in a corpus.

The suffix index provides candidate match locations, which are then verified exactly. The *segment* of text covered by
each location's windows is extracted (the ``stretch`` column), identical segments are counted, and distinct segments
that share an anchor are compared window by window.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from wearwatch.functions.arrays import assign_group_ids, concat_ranges, rebatch_by_group
from wearwatch.llm.chunks import (
    unflatten_strings,
    chunks,
    flatten_strings,
    sizes_to_offsets,
)
from wearwatch.llm.corpus import (
    DOC_ID,
    ROW_KEY,
    ROW_KEY_SQL,
    TEXT,
    pack_keyed_rows,
    shuffle_partitions,
    limit_batch_sizes,
    stored,
    unpack_with_text,
)
from wearwatch.llm.corpus_index import CorpusIndex
from wearwatch.llm.suffix_index import SuffixIndex, sample_suffixes, get_prefix_length
from wearwatch.operators.skew import Lookup
from wearwatch.sources.scratch import new_scratch_path, scratch_scope

_SEGMENTS_PER_BATCH = 4096
_WINDOW_BYTES_PER_BATCH = 4 * 2**20
_WINDOWS_PER_BAND = 16


class ShortRepeatLimits(NamedTuple):
    """Size limits for repeats that are too short to count as copied passages, such as licence lines or sayings."""

    max_words: int = 0
    max_bytes: int = 0

    def fits(self, repeat: bytes) -> bool:
        """Return whether the repeat is within both limits. Words split on ASCII whitespace; partial words count."""
        return len(repeat) <= self.max_bytes and len(repeat.split()) <= self.max_words


def _hash_join_texts(texts: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Shuffle hash join with the narrow results as the build side, so the texts are streamed and never sorted."""
    return texts.join(results.hint("shuffle_hash"), ROW_KEY, how)


def _group_matches_by_row(matches: DataFrame) -> DataFrame:
    return matches.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("position", "first_window", "windows")).alias("places")
    )


def _find_long_matches(docs: DataFrame, min_length: int, num_batches: int) -> DataFrame:
    """Return the long match locations (``places``) for each row key. Input partitions are batched round-robin."""
    spark = docs.sparkSession
    path = new_scratch_path(spark, "matches")
    with scratch_scope(spark):
        sampled = sample_suffixes(docs, min_length).withColumn(
            "batch", F.spark_partition_id() % num_batches
        )
        # Each file holds one batch, so its statistics enable data skipping. Partitioning by batch would add a sort.
        suffixes = stored(sampled)
        index = SuffixIndex(spark, shuffle_partitions(spark))
        batch_ids = sorted(
            row.batch for row in suffixes.select("batch").distinct().collect()
        ) or [0]
        matches = reduce(
            DataFrame.unionByName,
            [index.add(suffixes.where(f"batch = {batch}")) for batch in batch_ids],
        )
        return stored(_group_matches_by_row(matches), path)


def _extract_candidate_segments(
    docs: DataFrame, matches: DataFrame, min_length: int
) -> DataFrame:
    """Return one row per match location: the segment's bytes (``stretch``), ``start`` offset and ``digest``, the
    digest of the anchor's prefix (``anchor``), and the anchor's offset within the segment (``lead``).
    """
    prefix_length = get_prefix_length(min_length)
    ddl = "key_hash long, key_id long, start int, lead int, anchor binary, digest binary, stretch binary"
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def iter_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in chunks(batches, 2**20):
            for *key, text, locations in zip(
                *(chunk[name].to_pylist() for name in (*ROW_KEY, "text")),
                chunk["places"],
            ):
                for position, start, num_windows in zip(
                    *(field.to_numpy().tolist() for field in locations.values.flatten())
                ):
                    segment = text[start : start + num_windows + min_length - 1]
                    prefix = text[position : position + prefix_length]
                    yield *key, start, position - start, xxh3_128_digest(
                        prefix
                    ), xxh3_128_digest(segment), segment

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_segments(batches), _SEGMENTS_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    matched_docs = _hash_join_texts(
        docs.selectExpr(*ROW_KEY_SQL, f"binary({TEXT}) AS text"), matches, "inner"
    )
    return matched_docs.mapInArrow(extract_segments, schema)


def _find_repeated_windows(variants: pa.RecordBatch, min_length: int) -> pa.RecordBatch:
    """Find repeated windows in a batch of segments by exact byte comparison."""
    data, offsets = flatten_strings(variants["stretch"])
    window_counts = np.diff(offsets) - min_length + 1
    starts = concat_ranges(offsets[:-1], window_counts)
    variant_ids = np.repeat(np.arange(len(variants)), window_counts)
    windows = np.ndarray(
        len(data) - min_length + 1, f"V{min_length}", data, strides=(1,)
    )[starts]
    window_ids = (
        unflatten_strings(
            windows.view(np.uint8), min_length * np.arange(len(starts) + 1)
        )
        .dictionary_encode()
        .indices
    )
    repeated = np.flatnonzero(np.bincount(window_ids)[window_ids] > 1)
    matched_ids, first, match_counts = np.unique(
        variant_ids[repeated], return_index=True, return_counts=True
    )
    low, high = (
        starts[repeated[idx]] - offsets[matched_ids]
        for idx in (first, first + match_counts - 1)
    )
    spans = pa.record_batch(
        [variants["digest"].take(matched_ids), low, high], ["digest", "low", "high"]
    )
    return spans.filter(variants["copies"].to_numpy()[matched_ids] == 1)


def _compare_in_tasks(variants: DataFrame, min_length: int) -> DataFrame:
    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, ["anchor"]):
            group_ids = assign_group_ids(batch, ["anchor"])
            needs_check = (np.bincount(group_ids) > 1) & (
                np.bincount(group_ids, batch["copies"].to_numpy() == 1) > 0
            )
            batch = batch.filter(needs_check[group_ids])
            group_offsets = sizes_to_offsets(np.bincount(group_ids)[needs_check])
            if len(batch):
                window_bytes = min_length * sizes_to_offsets(
                    np.diff(flatten_strings(batch["stretch"])[1]) - min_length + 1
                )
                _, split_indices = np.unique(
                    window_bytes[group_offsets[:-1]] // _WINDOW_BYTES_PER_BATCH,
                    return_index=True,
                )
                for start, stop in pairwise(
                    [*group_offsets[split_indices], len(batch)]
                ):
                    yield _find_repeated_windows(batch[start:stop], min_length)

    partitioned = variants.repartition(
        shuffle_partitions(variants.sparkSession), "anchor"
    ).sortWithinPartitions("anchor")
    return partitioned.mapInArrow(
        compare_partition, "digest binary, low long, high long"
    )


def _compare_by_shuffle(variants: DataFrame, min_length: int) -> DataFrame:
    """Compare band groups still too large for one task by shuffling one row per window, keyed by a 128-bit hash."""
    partitioned = variants.repartition(
        shuffle_partitions(variants.sparkSession), "digest"
    )
    window = f"substring(stretch, at + 1, {min_length})"
    windows = partitioned.selectExpr(
        "*", f"explode(sequence(0L, length(stretch) - {min_length})) AS at"
    ).selectExpr(
        "digest",
        "copies",
        "at",
        f"xxhash64({window}) AS window_low",
        f"xxhash64(1, {window}) AS window_high",
    )
    join_keys = ["window_low", "window_high"]
    repeated = windows.where("copies = 1").join(
        windows.groupBy(*join_keys).count().where("count > 1"), join_keys, "left_semi"
    )
    return repeated.groupBy("digest").agg(
        F.min("at").alias("low"), F.max("at").alias("high")
    )


def _compare_in_bands(
    variants: DataFrame, min_length: int, max_variants: int
) -> DataFrame:
    """Compare segments of skewed anchors that are too large for one task, such as the anchor of a very common line.

    Segments are split into bands of a few windows at fixed offsets from the anchor. The bytes common to all windows in
    a band cover nearly a full window and become the band's anchor, so few distinct bands share the same key.
    """
    width = min(_WINDOWS_PER_BAND, min_length // 2)
    last_window = f"(length(stretch) - {min_length})"
    bands = variants.repartition(
        shuffle_partitions(variants.sparkSession), "digest"
    ).selectExpr(
        "*",
        f"explode(sequence((lead - {last_window}) DIV {width}, lead DIV {width})) AS band",
    )
    overlap_start = f"(lead - band * {width})"
    first = f"greatest({overlap_start} - {width - 1}, 0)"
    last = f"least({overlap_start}, {last_window})"
    segment = f"substring(stretch, {first} + 1, {last} - {first} + {min_length})"
    overlap = f"substring(stretch, {overlap_start} + 1, {min_length - width + 1})"
    columns = (
        f"{first} AS start",
        f"unhex(md5({overlap})) AS anchor",
        f"unhex(md5({segment})) AS digest",
    )
    band_segments = stored(
        bands.selectExpr(
            "digest AS whole", "copies", "0 AS lead", *columns, f"{segment} AS stretch"
        )
    )
    ranges = band_segments.where("copies = 1").join(
        _find_repeated_ranges(band_segments, min_length, max_variants, banded=True),
        "digest",
    )
    bounds = F.expr("min(start + low) AS low"), F.expr("max(start + high) AS high")
    return ranges.groupBy(F.col("whole").alias("digest")).agg(*bounds)


def _find_repeated_ranges(
    segments: DataFrame, min_length: int, max_variants: int, banded: bool = False
) -> DataFrame:
    """Return the offsets of the first (``low``) and last (``high``) repeated window for each segment ``digest``.

    All windows in a segment overlap, so these two also cover every window between them.
    """
    variants = stored(
        segments.groupBy("anchor", "lead", "digest", "stretch").agg(
            F.count("*").alias("copies")
        )
    )
    hot_anchors = Lookup(
        variants.groupBy("anchor").count().where(f"count > {max_variants}"), ["anchor"]
    )
    full_ranges = variants.where("copies > 1").selectExpr(
        "digest", "0L AS low", f"length(stretch) - {min_length}L AS high"
    )
    unskewed = hot_anchors.join(variants, "left_anti")
    skewed = hot_anchors.join(variants, "left_semi")
    ranges = full_ranges.union(_compare_in_tasks(unskewed, min_length))
    if hot_anchors.size and banded:
        ranges = ranges.union(_compare_by_shuffle(skewed, min_length))
    elif hot_anchors.size:
        ranges = ranges.union(_compare_in_bands(skewed, min_length, max_variants))
    return stored(ranges.hint("rebalance", "digest"))


def _find_repeated_spans(
    docs: DataFrame,
    min_length: int,
    num_batches: int,
    max_variants: int,
    index: CorpusIndex | None,
) -> DataFrame:
    """Return the sorted, merged ranges of repeated bytes (``spans``) for each row key that has repeats."""
    if index and index.min_length != min_length:
        raise ValueError(
            f"the index is for repeats of {index.min_length} bytes, not of {min_length}"
        )
    path = new_scratch_path(docs.sparkSession, "spans")
    with scratch_scope(docs.sparkSession), limit_batch_sizes(docs.sparkSession):
        matches = (
            _group_matches_by_row(index.matches())
            if index
            else _find_long_matches(docs, min_length, num_batches)
        )
        segments = stored(_extract_candidate_segments(docs, matches, min_length))
        ranges = segments.join(
            _find_repeated_ranges(segments, min_length, max_variants), "digest"
        )
        span = f"struct(start + low AS start, start + high + {min_length} AS end)"
        spans_by_row = ranges.groupBy(*ROW_KEY).agg(
            F.expr(f"sort_array(collect_set({span})) AS parts")
        )
        starts = "filter(parts.start, (at, index) -> coalesce(get(parts, index - 1).end < at, true))"
        ends = "filter(parts.end, (at, index) -> coalesce(get(parts, index + 1).start > at, true))"
        merged_spans = f"zip_with({starts}, {ends}, (low, high) -> struct(low AS start, high AS end)) AS spans"
        return stored(stored(spans_by_row).selectExpr(*ROW_KEY, merged_spans), path)


def _retained_bytes_expr() -> Column:
    """Build an expression for the bytes of ``text`` outside its ``spans``.

    The outer ``transform`` binds the bytes once to avoid copying the whole text for each run. Runs are concatenated as
    hex because ``array_join`` only accepts strings and a span may split a multi-byte character.
    """
    starts = "concat(array(0L), spans.end)"
    ends = "concat(spans.start, array(bigint(length(data))))"
    runs = f"zip_with({starts}, {ends}, (low, high) -> hex(substring(data, low + 1, high - low)))"
    concatenated = (
        f"transform(array(binary(text)), data -> unhex(array_join({runs}, '')))[0]"
    )
    return F.expr(f"if(size(spans) = 0, binary(text), {concatenated})")


def _iter_retained_runs(
    texts: pa.Array, spans: pa.Array, spared: ShortRepeatLimits
) -> Iterator[list[bytes]]:
    for text, row_spans in zip(texts.cast(pa.large_binary()), spans.to_pylist()):
        text = text.as_py() or b""
        spans_to_remove = [
            span
            for span in row_spans or ()
            if not spared.fits(text[span["start"] : span["end"]])
        ]
        boundaries = [
            0,
            *(offset for span in spans_to_remove for offset in span.values()),
            len(text),
        ]
        yield [text[start:end] for start, end in batched(boundaries, 2)]


def find_repeats(
    docs: DataFrame,
    min_length: int = 400,
    num_batches: int = 4,
    max_variants: int = 256,
    index: CorpusIndex | None = None,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, repeated UTF-8 byte ``spans`` and remaining bytes (``kept``).

    A byte is repeated if it lies in a window of ``min_length`` bytes that also occurs at another position in any
    document. All occurrences are removed, including the first, and windows never cross document boundaries. Duplicate
    rows count as repeats. Null or short texts have no spans. Neither ``num_batches`` nor ``max_variants`` (the maximum
    number of distinct segments per anchor compared in one task) affects the result.

    Pass an ``index`` that already contains all the documents to get the same result without reindexing.
    """
    rows = docs.selectExpr(*ROW_KEY_SQL, f"{DOC_ID} AS doc_id", f"{TEXT} AS text")
    rows = _hash_join_texts(
        rows,
        _find_repeated_spans(docs, min_length, num_batches, max_variants, index),
        "left",
    )
    return rows.withColumn("spans", F.coalesce("spans", F.array())).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        "spans",
        _retained_bytes_expr().alias("kept"),
    )


def remove_repeats(
    docs: DataFrame,
    min_length: int = 400,
    num_batches: int = 4,
    max_variants: int = 256,
    index: CorpusIndex | None = None,
    spared: ShortRepeatLimits = ShortRepeatLimits(),
) -> DataFrame:
    """Remove the spans found by ``find_repeats``, except those within the ``spared`` limits. Keep all rows and columns.

    A character split by a span boundary is removed with the span. A fully repeated text becomes an empty string.
    """

    @F.arrow_udf("string")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        decoded = (
            "".join(run.decode(errors="ignore") for run in runs)
            for runs in _iter_retained_runs(texts, spans, spared)
        )
        return pa.array(decoded, pa.string())

    rows = _hash_join_texts(
        pack_keyed_rows(docs),
        _find_repeated_spans(docs, min_length, num_batches, max_variants, index),
        "left",
    )
    matched_text = F.expr("if(spans IS NULL, NULL, make_valid_utf8(row.text))")
    return unpack_with_text(
        rows,
        F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(
            remove_spans(matched_text, "spans")
        ),
    )
