"""Data quality checks on the raw tables: missing data, duplicates and rows excluded from the machine log."""

from pyspark.sql import DataFrame

from wearwatch.functions.numbers import is_finite
from wearwatch.functions.times import HOUR, hours_between, micros_between, period_index
from wearwatch.operators.frames import aggregate, union_all, with_columns
from wearwatch.operators.machine_log import (
    MACHINE_TIME_KEYS,
    union_events,
    aggregate_events,
    count_register_rows,
)
from wearwatch.operators.skew import Lookup
from wearwatch.schema import KIND_COLUMNS, KIND_FLAGS, SENSORS
from wearwatch.sources.tables import Fleet

_VALID_VALUE_CONDITIONS = {
    "telemetry": " AND ".join(map(is_finite, SENSORS)),
    "machines": "model IS NOT NULL AND age IS NOT NULL",
    **{
        table: f"{column} IN {tuple(KIND_FLAGS[table])}"
        for table, column in KIND_COLUMNS.items()
    },
}


def profile_source_quality(fleet: Fleet) -> DataFrame:
    """Count each raw table's duplicates and its rows with null keys, unregistered machines or invalid values."""
    register_counts = count_register_rows(fleet.machines)

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        has_null_key = " OR ".join(
            f"{key} IS NULL" for key in MACHINE_TIME_KEYS if key in df.columns
        )
        machine_metrics = aggregate(
            df.groupBy(*df.columns).count(),
            ["machineid"],
            {
                "n_rows": "sum(count)",
                "null_keys": f"sum(if({has_null_key}, count, 0))",
                "repeated_rows": "sum(count - 1)",
                "bad_values": f"sum(if({_VALID_VALUE_CONDITIONS[name]}, 0, count))",
            },
        )
        unregistered_expr = (
            "if(machineid IS NOT NULL AND machine_rows IS NULL, n_rows, 0)"
        )
        metrics_df = with_columns(
            machine_metrics.join(register_counts, "machineid", "left"),
            {"unlisted_rows": unregistered_expr},
        )
        metric_columns = (
            "n_rows",
            "null_keys",
            "repeated_rows",
            "unlisted_rows",
            "bad_values",
        )
        return metrics_df.selectExpr(
            f"'{name}' AS table_name",
            *(f"coalesce(sum({column}), 0) AS {column}" for column in metric_columns),
        )

    return union_all(profile_table(name, df) for name, df in fleet._asdict().items())


def find_unflagged_events(fleet: Fleet) -> DataFrame:
    """Return the event rows that set no flag in the log, each with the first reason that applies."""
    events = union_events(fleet)
    event_lookup = Lookup(
        events.dropna().select(*MACHINE_TIME_KEYS).distinct(), MACHINE_TIME_KEYS
    )
    matched_keys = event_lookup.join(
        fleet.telemetry.select(*MACHINE_TIME_KEYS), "left_semi"
    ).distinct()
    reading_lookup = Lookup(
        with_columns(matched_keys, {"has_reading": "true"}), MACHINE_TIME_KEYS
    )
    register_lookup = Lookup(count_register_rows(fleet.machines), ["machineid"])
    reason = """CASE WHEN datetime IS NULL OR machineid IS NULL OR kind IS NULL THEN 'null_field'
                     WHEN flags IS NULL THEN 'unknown_kind'
                     WHEN machine_rows IS NULL THEN 'unlisted_machine'
                     WHEN has_reading IS NULL THEN 'no_reading' END"""
    joined_df = reading_lookup.join(register_lookup.join(events, "left"), "left")
    return joined_df.selectExpr(
        "table_name", "datetime", "machineid", "kind", f"{reason} AS reason"
    ).where("reason IS NOT NULL")


def find_log_fanout(fleet: Fleet) -> DataFrame:
    """Return the machine and timestamp pairs with multiple rows in the fan-out log, and the three fan-out factors."""
    reading_counts = aggregate(
        fleet.telemetry.dropna(subset=MACHINE_TIME_KEYS),
        MACHINE_TIME_KEYS,
        {"readings": "count(1)"},
    )
    joined_df = reading_counts.join(
        aggregate_events(fleet), MACHINE_TIME_KEYS, "left"
    ).fillna({"event_factor": 1})
    factors = Lookup(count_register_rows(fleet.machines), ["machineid"]).join(
        joined_df, "inner"
    )
    return factors.selectExpr(
        *MACHINE_TIME_KEYS,
        "readings",
        "machine_rows",
        "event_factor",
        "readings * machine_rows * event_factor AS log_rows",
    ).where("log_rows > 1")


def find_reading_gaps(telemetry: DataFrame, threshold_micros: int = HOUR) -> DataFrame:
    """Find gaps longer than ``threshold_micros`` between a machine's consecutive readings.

    No such gap fits inside one period of that length, so each period is first aggregated to its first
    and last reading. A machine's row count is then bounded by its time span, regardless of sampling rate.
    """
    bucketed_df = with_columns(
        telemetry.select(*MACHINE_TIME_KEYS).dropna(),
        {"period": period_index("datetime", threshold_micros)},
    )
    period_bounds = aggregate(
        bucketed_df,
        ["machineid", "period"],
        {"gap_end": "min(datetime)", "last": "max(datetime)"},
    )
    gaps = with_columns(
        period_bounds,
        {"gap_start": "lag(last) OVER (PARTITION BY machineid ORDER BY period)"},
    )
    return gaps.where(
        f"{micros_between('gap_start', 'gap_end')} > {threshold_micros}"
    ).selectExpr(
        "machineid",
        "gap_start",
        "gap_end",
        f"{hours_between('gap_start', 'gap_end')} AS gap_hours",
    )
