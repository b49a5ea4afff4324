"""Sensor statistics over the last 12, 24 and 36 hours, at any sampling rate.

Spark rescans a sliding window frame for every row, which is quadratic for a machine that reports many
times a second. Here Spark only partitions and sorts the readings, and tasks compute each frame by
merging a few partial aggregates.

A hot machine cannot be split into contiguous time ranges, since each would need the preceding 36 hours.
It is split by offset within a 12-hour period instead: one chunk (the ``piece`` column) might hold its
readings from 3:00 to 3:10 and from 15:00 to 15:10 of every day. Every frame then starts and ends in the
same chunk, and the rest of each period is added to the chunk as two summary rows. No reading is duplicated.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wearwatch.functions.arrays import (
    assign_group_ids,
    to_matrix,
    rebatch_by_group,
    append_matrix,
)
from wearwatch.functions.numbers import finite_or_null
from wearwatch.functions.statistics import merge_moment_ranges
from wearwatch.functions.times import HOUR, epoch_micros, floor_div, from_epoch_micros
from wearwatch.operators.blocks import block_size_expr
from wearwatch.operators.frames import (
    aggregate,
    build_output_schema,
    union_all,
    with_columns,
)
from wearwatch.operators.skew import SkewProfile, measure_skew
from wearwatch.operators.timeline import Timeline
from wearwatch.schema import SENSORS, STATISTICS, WINDOWS

_PERIOD_MICROS = min(WINDOWS) * HOUR
_MAX_FRAME_MICROS = max(WINDOWS) * HOUR
_FRAME_COUNT_COLUMNS = tuple(f"readings{window_hours}" for window_hours in WINDOWS)
_CHUNK_KEYS = ("machineid", "piece")
# A task needs about 2 KB of memory per reading in a chunk, so the skew threshold is lower than elsewhere.
_ROW_WEIGHT = 3

# Summary rows hold each sensor's count, mean and sum of squared deviations. Readings only fill the mean columns.
_MOMENT_COLUMNS = (
    *(f"{sensor}_n" for sensor in SENSORS),
    *SENSORS,
    *(f"{sensor}_squares" for sensor in SENSORS),
)
_BEFORE, _READING, _AFTER = -1, 0, 1


def compute_time_window_statistics(telemetry: DataFrame) -> DataFrame:
    """Return one row per machine and timestamp, with the reading count and statistics of its three frames."""
    readings = telemetry.where(
        "machineid IS NOT NULL AND datetime IS NOT NULL"
    ).selectExpr(
        "machineid",
        f"{epoch_micros('datetime')} AS time",
        *(f"{finite_or_null(sensor)} AS {sensor}" for sensor in SENSORS),
    )
    skew = measure_skew(readings, ["machineid"], _ROW_WEIGHT)
    parts = []
    if (ordinary_df := skew.ordinary(readings)) is not None:
        parts.append(
            _compute_frame_statistics(with_columns(ordinary_df, {"piece": "0L"}))
        )
    if skew.hot_rows:
        chunks = _split_into_chunks(readings, skew)
        parts.append(
            _compute_frame_statistics(
                chunks, summaries=_build_boundary_summaries(chunks)
            )
        )
    return union_all(parts)


def _compute_frame_statistics(
    chunks: DataFrame, summaries: DataFrame | None = None
) -> DataFrame:
    combined_df = union_all([with_columns(chunks, {"role": f"{_READING}"}), summaries])
    sorted_df = combined_df.repartition(*_CHUNK_KEYS).sortWithinPartitions(
        *_CHUNK_KEYS, "time", "role"
    )
    output_types = dict.fromkeys(_FRAME_COUNT_COLUMNS, "bigint") | dict.fromkeys(
        STATISTICS, "double"
    )
    stats_df = sorted_df.mapInArrow(
        _aggregate_frames,
        build_output_schema(combined_df, ["machineid", "time"], **output_types),
    )
    return stats_df.selectExpr(
        "machineid", f"{from_epoch_micros('time')} AS datetime", *output_types
    )


def _split_into_chunks(readings: DataFrame, skew: SkewProfile) -> DataFrame:
    hot_df = with_columns(
        skew.hot(readings), {"phase": f"pmod(time, {_PERIOD_MICROS})"}
    )
    numbered_df = Timeline.of_parts(
        None, hot_df, skew.hot_rows, ["machineid"], ["phase", "time"]
    ).rows
    return numbered_df.selectExpr(
        "machineid",
        "time",
        *SENSORS,
        f"position div {block_size_expr(numbered_df)} AS piece",
    )


def _build_boundary_summaries(chunks: DataFrame) -> DataFrame:
    """Summarise the preceding and following chunks for each chunk and each period that its frames overlap."""
    agg_exprs = {"start": "min(time)", "end": "max(time)", "readings": "count(1)"}
    for sensor in SENSORS:
        agg_exprs[f"{sensor}_n"] = f"double(count({sensor}))"
        agg_exprs[sensor] = (
            f"if(min({sensor}) = max({sensor}), min({sensor}), avg({sensor}))"
        )
        agg_exprs[f"{sensor}_squares"] = f"var_pop({sensor}) * count({sensor})"
    bucketed_df = with_columns(
        chunks, {"own_period": floor_div("time", _PERIOD_MICROS)}
    )
    partials = aggregate(bucketed_df, [*_CHUNK_KEYS, "own_period"], agg_exprs)
    periods_expr = (
        f"sequence(own_period - {_MAX_FRAME_MICROS // _PERIOD_MICROS}, own_period)"
    )
    exploded_df = with_columns(partials, {"period": f"explode({periods_expr})"})
    schema = build_output_schema(
        partials,
        [*_CHUNK_KEYS, "readings"],
        time="bigint",
        role="int",
        **dict.fromkeys(_MOMENT_COLUMNS, "double"),
    )
    return exploded_df.groupBy("machineid", "period").applyInArrow(
        _summarise_other_chunks, schema
    )


def _summarise_other_chunks(group: pa.Table) -> pa.Table:
    """Merge one period's partial aggregates before and after each chunk in the group.

    A summary takes the timestamp of its reading nearest to the chunk, so a frame includes all of it or none.
    """
    chunk_ids = np.unique(group["piece"].to_numpy())
    partials = group.filter(
        group["own_period"].to_numpy() == group["period"].to_numpy()
    ).sort_by("piece")
    before_stops, after_starts = (
        np.searchsorted(partials["piece"].to_numpy(), chunk_ids, side)
        for side in ("left", "right")
    )
    starts = np.concatenate([np.zeros_like(before_stops), after_starts])
    stops = np.concatenate([before_stops, np.full_like(after_starts, len(partials))])
    non_empty = np.flatnonzero(starts < stops)
    starts = starts[non_empty]
    stops = stops[non_empty]
    is_before = non_empty < len(chunk_ids)
    reading_counts, moments = _combine_moments(partials, starts, stops)
    summaries = {
        "machineid": np.full(len(non_empty), group["machineid"][0].as_py()),
        "piece": np.tile(chunk_ids, 2)[non_empty],
        "readings": reading_counts,
        "time": np.where(
            is_before,
            partials["end"].to_numpy()[stops - 1],
            partials["start"].to_numpy()[starts],
        ),
        "role": np.where(is_before, _BEFORE, _AFTER).astype(np.int32),
    }
    return pa.table(
        append_matrix(pa.record_batch(summaries), _MOMENT_COLUMNS, np.hstack(moments).T)
    )


def _combine_moments(
    rows: pa.RecordBatch | pa.Table, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the reading count and merged moments of each row range. Rows may be readings or summaries."""
    values = to_matrix(rows, SENSORS)
    weights = np.ones(len(rows), np.int64)
    moments = np.stack([~np.isnan(values), values, np.zeros_like(values)])
    if "readings" in rows.column_names:
        precomputed = to_matrix(rows, _MOMENT_COLUMNS).reshape(moments.shape)
        weights = rows["readings"].fill_null(1).to_numpy()
        moments = np.where(np.isnan(precomputed), moments, precomputed)
    prefix_sums = np.concatenate([[0], np.cumsum(weights)])
    return prefix_sums[stops] - prefix_sums[starts], merge_moment_ranges(
        np.nan_to_num(moments.transpose(0, 2, 1).copy()), starts, stops
    )


def _aggregate_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate the frames ending at the last reading of each timestamp.

    All chunks in a batch share one time axis, with gaps between them so that no frame spans two chunks.
    """
    for batch in rebatch_by_group(batches, _CHUNK_KEYS):
        deltas = np.minimum(np.diff(batch["time"].to_numpy()), _MAX_FRAME_MICROS)
        deltas = np.append(
            np.where(
                np.diff(assign_group_ids(batch, _CHUNK_KEYS)), _MAX_FRAME_MICROS, deltas
            ),
            _MAX_FRAME_MICROS,
        )
        time_axis = np.cumsum(deltas) - deltas
        ends = np.flatnonzero((deltas > 0) & (batch["role"].to_numpy() == _READING))
        starts = np.concatenate(
            [
                np.searchsorted(
                    time_axis, time_axis[ends] - window_hours * HOUR, "right"
                )
                for window_hours in WINDOWS
            ]
        )
        reading_counts, (count, mean, m2) = _combine_moments(
            batch, starts, np.tile(ends + 1, len(WINDOWS))
        )

        stddev = np.where(count > 1, np.sqrt(m2 / np.maximum(count - 1, 1)), np.nan)
        statistics = np.hstack(
            np.split(
                np.hstack([np.where(count > 0, mean, np.nan), stddev]), len(WINDOWS)
            )
        )
        columns = [*np.split(reading_counts, len(WINDOWS)), *statistics.T]
        yield append_matrix(
            batch.select(["machineid", "time"]).take(ends),
            [*_FRAME_COUNT_COLUMNS, *STATISTICS],
            columns,
        )
