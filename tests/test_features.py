"""Tests for rolling statistics, event counters and labels against known expected values."""

from math import sqrt
from random import Random
from statistics import mean, stdev

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.odd_fleet import at_hour
from tests.support import override_size_limits, assert_same_rows
from wearwatch.functions.flags import FLAG_MASKS
from wearwatch.functions.statistics import merge_moment_ranges
from wearwatch.operators.counters import (
    legacy_counters,
    prior_event_counters,
    serving_counters,
)
from wearwatch.operators.features import failure_labels, build_training_set
from wearwatch.operators.hourly import compute_time_window_statistics
from wearwatch.operators.timeline import Timeline
from wearwatch.schema import FEATURES, RAW_SCHEMAS, SENSORS, WINDOWS


def make_history(
    spark, values: list[float | None], **ticks_by_flag: list[int]
) -> Timeline:
    """Build a single-machine timeline in which all four sensors report the given values."""
    rows = [
        (
            tick,
            value,
            sum(
                FLAG_MASKS[flag]
                for flag, ticks in ticks_by_flag.items()
                if tick in ticks
            ),
        )
        for tick, value in enumerate(values, 1)
    ]
    df = spark.createDataFrame(rows, "time int, value double, flags int")
    readings_df = df.selectExpr(
        "1L AS machineid",
        "time",
        "flags",
        *(f"value AS {sensor}" for sensor in SENSORS),
    )
    return Timeline.of(readings_df, ["machineid"], ["time"], "tick")


def test_single_full_window_yields_one_row_with_expected_statistics(spark):
    training_df = build_training_set(
        make_history(spark, [float(value) for value in range(1, 37)])
    )
    [row] = training_df.collect()
    assert training_df.columns == ["machineid", "tick", *FEATURES, "label"]
    assert (row.pressure_mean12, row.pressure_mean24, row.pressure_mean36) == (
        30.5,
        24.5,
        18.5,
    )
    assert (row.volt_std12, row.volt_std24, row.volt_std36) == (
        sqrt(13),
        sqrt(50),
        sqrt(111),
    )


def test_custom_windows_and_lookahead_apply_to_hot_key(spark):
    with override_size_limits(spark, group_rows=100):
        timeline = make_history(
            spark, [float(value) for value in range(1, 121)], failure1=[100]
        )
        pdf = (
            build_training_set(timeline, lookahead=5, windows=[60, 3])
            .orderBy("tick")
            .toPandas()
        )
    assert list(pdf.tick) == list(range(60, 121)) and list(
        pdf.tick[pdf.label == 1]
    ) == list(range(95, 101))
    assert (pdf.volt_mean3 == pdf.tick - 1).all() and (
        pdf.volt_mean60 == pdf.tick - 29.5
    ).all()
    assert (pdf.rotate_std3 == 1).all() and (pdf.rotate_std60 == sqrt(305)).all()


def test_outliers_and_nans_affect_only_windows_containing_them(spark):
    values = [0.1] * 35 + [1e15] + [0.1] * 36 + [float("nan")] + [0.1] * 12
    rows = {
        row.tick: row
        for row in build_training_set(make_history(spark, values)).collect()
    }
    assert rows[47].volt_std12 > 1e14 and (
        rows[48].volt_mean12,
        rows[48].volt_std12,
    ) == (0.1, 0)
    assert rows[72].volt_std36 == 0 and rows[73].volt is None
    assert (rows[84].volt_mean12, rows[85].volt_mean12, rows[85].volt_mean24) == (
        None,
        0.1,
        None,
    )


def test_prior_event_legacy_and_serving_counters_match_expected_values(spark):
    timeline = make_history(spark, [0.0] * 42, service1=[3, 36, 38, 40], error2=[39])
    counter_specs = (
        prior_event_counters(prefix="prior_"),
        legacy_counters(prefix="old_"),
        serving_counters(prefix="live_"),
    )
    pdf = (
        timeline.derive(*counter_specs)
        .rows.where("tick >= 36")
        .orderBy("tick")
        .toPandas()
    )
    assert list(pdf.prior_service1) == [33, 1, 2, 1, 2, 1, 2]
    assert list(pdf.old_service1) == [33, 1, 2, 1, 2, 3, 4]
    assert list(pdf.live_service1) == [36, 37, 1, 2, 1, 2, 3]
    assert list(pdf.old_error2) == [36, 37, 38, 39, 0, 0, 0]
    assert (
        list(pdf.prior_error4)
        == list(pdf.old_error4)
        == list(pdf.live_error4)
        == list(range(36, 43))
    )


def test_failure_labels_cover_failure_row_and_84_preceding_rows(spark):
    timeline = make_history(
        spark, [0.0] * 200, failure1=[1], failure2=[85], failure3=[86], failure4=[200]
    )
    pdf = timeline.derive(failure_labels(per_component=True)).rows.toPandas()
    positive_ticks = {
        label: sorted(pdf.tick[pdf[label] == 1])
        for label in ("label1", "label2", "label3", "label4")
    }
    assert list(positive_ticks.values()) == [
        [1],
        [*range(1, 86)],
        [*range(2, 87)],
        [*range(116, 201)],
    ]
    assert sorted(pdf.tick[pdf.label == 0]) == [*range(87, 116)]


@pytest.mark.parametrize("group_rows", [10_000, 50])
def test_time_window_statistics_match_reference_with_bursts_and_duplicates(
    spark, group_rows
):
    rng = Random(5)
    times = [rng.randrange(400) / 4 for _ in range(200)] + [
        12 * rng.randrange(9) for _ in range(200)
    ]
    readings = [(time, rng.choice([None, 3.0, rng.random()])) for time in times]
    expected = []
    for time in set(times):
        expected.append(row := {"datetime": at_hour(time)})
        for window_hours in WINDOWS:
            window_values = [
                value
                for reading_time, value in readings
                if time - window_hours < reading_time <= time
            ]
            non_null_values = [value for value in window_values if value is not None]
            row[f"readings{window_hours}"] = len(window_values)
            row[f"volt_mean{window_hours}"] = (
                mean(non_null_values) if non_null_values else None
            )
            row[f"volt_std{window_hours}"] = (
                stdev(non_null_values) if len(non_null_values) > 1 else None
            )
    rows = [(at_hour(time), 1, value, None, None, None) for time, value in readings]
    with override_size_limits(spark, group_rows):
        stats_df = compute_time_window_statistics(
            spark.createDataFrame(rows, RAW_SCHEMAS["telemetry"])
        )
        assert_same_rows(stats_df.select(*expected[0]), expected)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.floats(-1e6, 1e6), min_size=1, max_size=70))
def test_merged_moments_match_numpy_for_every_suffix(values):
    moments = np.array([np.ones(len(values)), values, np.zeros(len(values))])[..., None]
    starts = np.arange(len(values))
    counts, means, sum_sq_deviations = merge_moment_ranges(
        moments, starts, np.full(len(values), len(values))
    )[..., 0]
    np.testing.assert_allclose(
        means, [np.mean(values[start:]) for start in starts], atol=1e-8
    )
    np.testing.assert_allclose(
        np.sqrt(sum_sq_deviations / counts),
        [np.std(values[start:]) for start in starts],
        atol=1e-8,
    )
