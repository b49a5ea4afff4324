"""Rolling means and sample standard deviations, by default over the last 12, 24 and 36 readings.

Spark partitions, sorts and numbers the rows. Its sliding windows would then recompute the whole frame
for every row, so this last step streams each sorted partition through NumPy instead.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wearwatch.functions.arrays import pack_vectors, to_matrix, append_matrix
from wearwatch.functions.numbers import finite_or_null
from wearwatch.functions.statistics import compute_rolling_statistics
from wearwatch.operators.frames import map_batches, build_output_schema
from wearwatch.operators.timeline import Timeline
from wearwatch.schema import COUNTERS, SENSORS, WINDOWS, statistic_names


def rolling_statistics(
    timeline: Timeline,
    columns: Sequence[str],
    condition: str = "true",
    windows: Sequence[int] = WINDOWS,
) -> DataFrame:
    """Return ``columns`` and rolling statistics, shortest window first, for the rows matching ``condition``.

    A statistic is null unless its window is full of finite values. Non-finite sensor values become null.
    """
    windows = sorted(set(windows))
    if windows[0] < 2:
        raise ValueError("a window needs at least two readings")
    stat_columns = statistic_names(windows)

    def append_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, statistics in _iter_rolling_statistics(batches, windows):
            yield append_matrix(batch.select(list(columns)), stat_columns, statistics)

    readings = _get_ordered_readings(timeline, columns, condition, windows)
    return map_batches(
        readings,
        ["*"],
        append_statistics,
        build_output_schema(readings, columns, **dict.fromkeys(stat_columns, "double")),
    )


def compute_rolling_vectors(
    timeline: Timeline, columns: Sequence[str], condition: str = "true"
) -> DataFrame:
    """Like ``rolling_statistics``, but pack all 36 ``features`` into a vector. Requires the counter columns."""

    def append_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, statistics in _iter_rolling_statistics(batches, WINDOWS):
            features = np.concatenate(
                [to_matrix(batch, SENSORS), statistics, to_matrix(batch, COUNTERS)]
            )
            yield batch.select(list(columns)).append_column(
                "features", pack_vectors(features.T)
            )

    readings = _get_ordered_readings(
        timeline, [*columns, *COUNTERS], condition, WINDOWS
    )
    return map_batches(
        readings,
        ["*"],
        append_features,
        build_output_schema(readings, columns, features="binary"),
    )


def _get_ordered_readings(
    timeline: Timeline, columns: Sequence[str], condition: str, windows: Sequence[int]
) -> DataFrame:
    passthrough_columns = [
        name for name in dict.fromkeys(columns) if name not in SENSORS
    ]
    sensor_exprs = [f"{finite_or_null(sensor)} AS {sensor}" for sensor in SENSORS]
    return timeline.in_order(
        max(windows) - 1,
        [*passthrough_columns, *sensor_exprs, f"{timeline.position} AS _position"],
        condition,
    )


def _iter_rolling_statistics(
    batches: Iterator[pa.RecordBatch], windows: Sequence[int]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each batch's ``_wanted`` rows and their statistics, carrying over only one window between batches.

    A window that starts before its machine's first row would include another machine's readings, so it is set to NaN.
    """
    lookback = max(windows) - 1
    window_sizes = np.repeat(windows, 2 * len(SENSORS))
    values = np.full((len(SENSORS), lookback), np.nan)
    for batch in batches:
        values = np.hstack([values[:, -lookback:], to_matrix(batch, SENSORS)])
        lags = (
            values[:, start : start + len(batch)] for start in range(lookback, -1, -1)
        )
        statistics = compute_rolling_statistics(lags, windows)
        statistics[batch["_position"].to_numpy() < window_sizes[:, None]] = np.nan
        output_mask = batch["_wanted"].fill_null(False)
        yield batch.filter(output_mask), statistics.compress(
            output_mask.to_numpy(zero_copy_only=False), axis=1
        )
