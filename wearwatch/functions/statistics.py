"""Vectorized rolling means and sample standard deviations."""

from collections.abc import Iterable, Sequence

import numpy as np

from wearwatch.schema import WINDOWS


def compute_rolling_statistics(
    lags: Iterable[np.ndarray], windows: Sequence[int] = WINDOWS
) -> np.ndarray:
    """Compute a (statistic, row) array of rolling statistics from one (sensor, row) array per lag, latest first.

    Each window sums deltas from its own latest value, so constant values give a standard deviation of
    exactly zero, and an outlier has no effect once it leaves the window. NaN propagates to the windows
    that contain it. Batch and streaming features both use this function, so they are bitwise identical.
    """
    lags = iter(lags)
    latest = next(lags)
    delta_sum, sum_squares, delta = np.zeros((3, *latest.shape))
    statistics = []
    with np.errstate(over="ignore", invalid="ignore"):
        for count, values in enumerate(lags, 2):
            delta_sum += np.subtract(values, latest, out=delta)
            sum_squares += np.square(delta, out=delta)
            if count in windows:
                statistics += [
                    latest + delta_sum / count,
                    np.sqrt(
                        (sum_squares - delta_sum * delta_sum / count) / (count - 1)
                    ),
                ]
    return np.concatenate(statistics)


def merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sets of moments (count, mean, sum of squared deviations) as in Chan, Golub and LeVeque (1979)."""
    count = left[0] + right[0]
    delta = right[1] - left[1]
    mean_shift = delta * (right[0] / np.maximum(count, 1))
    return np.stack(
        [
            count,
            left[1] + mean_shift,
            left[2] + right[2] + mean_shift * (delta * left[0]),
        ]
    )


def merge_moment_ranges(
    moments: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Merge ``moments``, an array of shape (moment, row, sensor), over each row range [start, stop).

    Each range is merged from blocks of 1, 2, 4, ... rows. No block is ever subtracted, so constant values give
    a standard deviation of exactly zero and values outside the range have no effect.
    """
    merged = np.zeros((len(moments), len(starts), moments.shape[2]))
    lengths, offsets = stops - starts, starts.copy()
    with np.errstate(over="ignore", invalid="ignore"):
        for block_size in 2 ** np.arange(int(lengths.max(initial=0)).bit_length()):
            range_ids = np.flatnonzero(lengths & block_size)
            merged[:, range_ids] = merge_moments(
                merged.take(range_ids, axis=1), moments.take(offsets[range_ids], axis=1)
            )
            offsets[range_ids] += block_size
            moments = merge_moments(moments[:, :-block_size], moments[:, block_size:])
    return merged
