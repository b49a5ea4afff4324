"""Tests for reports on a single-machine dataset small enough to compute every expected value by hand.

The machine has hourly readings for 130 ticks and fails at tick 125, so ticks 41 to 125 have label 1. Its voltage is 10,
except for 20 on ticks 40 to 42 and from tick 100 onward. Its model predicts a failure at 15 volts or more.

It sends ticks 1 to 40, one every 5 seconds, with 10 volts (20 on tick 37) and a pressure equal to the tick.
It then sends a duplicate of tick 39 with the wrong message key, followed by tick 200 after a long gap.
"""

from datetime import timedelta
from math import exp, sqrt

import pytest

from tests.odd_fleet import START, at_hour, make_message_json, write_tables
from wearwatch.plans import live, messages, scoring

HIGH, LOW = 1 / (1 + exp(-1)), 1 / (1 + exp(1))
TREE = [
    (0, 0, "volt", 15, 1, 2, 2, None, 6.0, 5.0),
    (0, 1, *[None] * 5, -1.0, None, 3.0),
    (0, 2, "volt", 30, 3, 4, 3, None, 2.0, 2.0),
    (0, 3, *[None] * 5, 1.0, None, 1.0),
    (0, 4, *[None] * 5, 3.0, None, 1.0),
]


def at_second(seconds: int):
    return START + timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    def make_payload(tick: int) -> str:
        return make_message_json(
            "Machine1",
            at_second(5 * tick),
            tick,
            volt=20 if tick == 37 else 10,
            pressure=tick,
        )

    events = [
        (at_second(5 * tick), "Machine1", make_payload(tick)) for tick in range(1, 41)
    ]
    events += [
        (at_second(231), "other", make_payload(39)),
        (at_second(1000), "Machine1", make_payload(200)),
    ]
    tables = {
        "telemetry": [
            (at_hour(tick), 1, 10 if tick < 40 or 42 < tick < 100 else 20, 1, 1, 1)
            for tick in range(1, 131)
        ],
        "machines": [(1, "make", 3)],
        "failures": [(at_hour(125), 1, "comp2")],
        "model_files": [("Machine1.model", TREE)],
        "sensor_messages": [
            (offset, *message) for offset, message in enumerate(events)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("worked"), tables)


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns or "*").collect()))


def test_binary_metrics(spark, data_dir):
    tp, fp, fn, tn = 2 + 26, 1 + 5, 57, 4
    kappa = 2 * (28 * 4 - 6 * 57) / (34 * 10 + 85 * 61)
    metrics = (
        32 / 95,
        85 / 95,
        kappa,
        28 / 85,
        0.4,
        28 / 34,
        4 / 61,
        85 / 95,
        28 / 95,
        34 / 95,
        (28 / 85 + 0.4) / 2,
    )
    expected = [
        pytest.approx((name, tp, fp, fn, tn, *metrics)) for name in ("Machine1", "all")
    ]
    assert collect_sorted_rows(scoring.binary_metrics(spark, data_dir)) == expected


def test_roc_auc_gives_ties_half_weight(spark, data_dir):
    expected_auc = (28 * 4 + (28 * 6 + 57 * 4) / 2) / (85 * 10)
    assert (
        collect_sorted_rows(scoring.score_auc(spark, data_dir), "auc")
        == [(pytest.approx(expected_auc),)] * 2
    )


def test_alert_episodes(spark, data_dir):
    assert collect_sorted_rows(scoring.alert_episodes(spark, data_dir)) == [
        (1, 40, 42, at_hour(40), at_hour(42), HIGH, True, False),
        (1, 100, 130, at_hour(100), at_hour(130), HIGH, True, True),
    ]


def test_warning_lead_time_is_capped_at_horizon(spark, data_dir):
    assert collect_sorted_rows(scoring.failure_warning_lead(spark, data_dir)) == [
        (1, 125, at_hour(125), 85, 28, 84, 84.0)
    ]


def test_bias_and_feature_contributions_sum_to_leaf_value(spark, data_dir):
    mean_leaf = (-1 * 3 + 1 + 3) / 5
    assert collect_sorted_rows(scoring.prediction_contributions(spark, data_dir)) == [
        pytest.approx((1, 130, "bias", mean_leaf, 0)),
        pytest.approx((1, 130, "volt", 1 - mean_leaf, 2)),
    ]


def test_leaf_rules(spark, data_dir):
    columns = "node", "at_least", "below", "takes_missing", "depth", "leaf"
    assert collect_sorted_rows(scoring.model_leaf_rules(spark, data_dir), *columns) == [
        (1, None, 15, False, 1, -1),
        (3, 15, 30, True, 2, 1),
        (4, 30, None, False, 2, 3),
    ]


def test_status_report_includes_duplicates_and_rounds_values(spark, data_dir):
    """The latest 12 records are ticks 31 to 40, the duplicate of 39, and 200. One of them has 20 volts."""
    columns = (
        "n_instants",
        "tick",
        "pressure_mean12",
        "volt_mean12",
        "volt_std12",
        "volt_mean36",
    )
    assert collect_sorted_rows(
        messages.machine_status_report(spark, data_dir), *columns
    ) == [(41, 200, 49.5, 10.83, 2.89, 10.28)]


def test_feed_health(spark, data_dir):
    assert collect_sorted_rows(messages.message_feed_health(spark, data_dir)) == [
        ("Machine1", 42, 1, 1, 1, 159, 36_000_000, 1)
    ]


def test_silence_alerts(spark, data_dir):
    assert collect_sorted_rows(live.stream_silence_alerts(spark, data_dir)) == [
        ("Machine1", at_second(231), at_second(431), at_second(1000), 40, LOW),
        ("Machine1", at_second(1000), at_second(1200), None, 200, LOW),
    ]


@pytest.mark.parametrize(
    ("job", "has_repeat"),
    [
        (messages.sliding_window_features, True),
        (live.stream_window_features, False),
        (live.stream_watermark_windows, False),
    ],
)
def test_sliding_windows(spark, data_dir, job, has_repeat):
    """Windows are full from tick 36 until tick 5 drops out. The duplicate arrives later, so streams drop it as late."""
    last_ticks = {184: 36, 188: 37, 192: 38, 196: 39, 200: 39} | dict.fromkeys(
        range(204, 225, 4), 40
    )
    first_ticks = dict.fromkeys(range(184, 205, 4), 1) | {
        208: 2,
        212: 3,
        216: 4,
        220: 4,
        224: 5,
    }
    windows_df = job(spark, data_dir)
    assert collect_sorted_rows(windows_df, "window_end", "tick", "n_records") == [
        (
            at_second(end),
            tick,
            tick - first_ticks[end] + 1 + (has_repeat and tick >= 39),
        )
        for end, tick in last_ticks.items()
    ]
    assert collect_sorted_rows(
        windows_df.where("tick = 36"), "pressure_mean12", "pressure_std36"
    ) == [(30.5, sqrt(111))]
