"""Tests that approximate aggregations stay within their documented error bounds."""

import numpy as np
import pandas as pd

from tests.support import assert_same_rows, run_sql, sample_dir
from wearwatch.operators.exploration import (
    estimate_active_machines,
    estimate_operating_ranges,
)
from wearwatch.plans.features import feature_deciles_approx
from wearwatch.plans.history import active_machines_approx, sensor_quantiles_approx
from wearwatch.schema import FEATURES, SENSORS

PERCENTILES = (1, 25, 50, 75, 99)


def assert_near_quantile(estimate: float, values: np.ndarray, quantile: float) -> None:
    min_rank = np.sum(values < estimate - 1e-9) + 1
    max_rank = np.sum(values <= estimate + 1e-9)
    tolerance = 0.005 * len(values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
    )


def test_sensor_quantiles_use_only_finite_values(spark, odd_dir):
    readings_pdf = pd.read_parquet(f"{odd_dir}/telemetry.parquet").melt(
        "machineid", list(SENSORS), "sensor"
    )
    groups = (
        readings_pdf[np.isfinite(readings_pdf.value)]
        .groupby(["machineid", "sensor"])
        .value
    )
    rows = sensor_quantiles_approx(spark, odd_dir).collect()
    assert {
        (row.machineid, row.sensor): row.n_values for row in rows
    } == groups.size().to_dict()
    for row in rows:
        for percentile in PERCENTILES:
            assert_near_quantile(
                row[f"p{percentile:02}"],
                groups.get_group((row.machineid, row.sensor)),
                percentile / 100,
            )


def test_quantiles_stay_within_tolerance_after_sketch_compaction(spark):
    readings_df = spark.range(300_000).selectExpr(
        "1L AS machineid", *(f"double(id) AS {name}" for name in SENSORS)
    )
    for row in estimate_operating_ranges(readings_df).collect():
        for percentile in PERCENTILES:
            assert_near_quantile(
                row[f"p{percentile:02}"], np.arange(300_000), percentile / 100
            )


def test_feature_deciles(spark):
    data_dir = sample_dir("sf0.001")
    training_pdf = run_sql(data_dir, "training_table").to_pandas()
    rows = feature_deciles_approx(spark, data_dir).collect()
    assert (
        len({(row.feature, row.label, row.decile) for row in rows})
        == len(rows)
        == len(FEATURES) * 2 * 9
    )
    for row in rows:
        values = training_pdf[row.feature][training_pdf.label == row.label].dropna()
        assert row.n_values == len(values)
        assert_near_quantile(row.estimate, values, row.decile / 10)


def test_distinct_counts_are_exact_for_small_fleet(spark, odd_dir):
    readings_pdf = pd.read_parquet(f"{odd_dir}/telemetry.parquet").dropna(
        subset=["machineid", "datetime"]
    )
    days = readings_pdf.datetime.dt.normalize()
    expected = [
        {
            "log_date": day.date(),
            "readings": len(day_pdf),
            "machines_day": day_pdf.machineid.nunique(),
            "machines_week": readings_pdf.machineid[
                days.between(day - pd.Timedelta(days=6), day)
            ].nunique(),
        }
        for day, day_pdf in readings_pdf.groupby(days)
    ]
    assert_same_rows(active_machines_approx(spark, odd_dir), expected)


def test_large_fleet_estimates_ignore_row_order_and_duplicates(spark):
    day_expr = "timestampadd(DAY, int(id div 100000), TIMESTAMP_NTZ '2024-03-08')"
    readings_df = spark.range(200_000, numPartitions=1).selectExpr(
        "id AS machineid", f"{day_expr} AS datetime"
    )
    first_day, second_day = sorted(
        estimate_active_machines(readings_df).drop("readings").collect()
    )
    np.testing.assert_allclose(
        [*first_day[1:], *second_day[1:]],
        [100_000, 100_000, 100_000, 200_000],
        rtol=0.05,
    )
    shuffled_df = readings_df.union(readings_df).repartition(7)
    assert sorted(estimate_active_machines(shuffled_df).drop("readings").collect()) == [
        first_day,
        second_day,
    ]
