"""Ordering, deduplication and health metrics for the decoded feed. Records are grouped by machine, not message key."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from wearwatch.functions.numbers import finite_or_null, round_half_away
from wearwatch.functions.times import SECOND, micros_between
from wearwatch.operators.frames import aggregate, top_n_per_group, explode_variants
from wearwatch.operators.scans import scan_exclusive
from wearwatch.operators.skew import Lookup
from wearwatch.operators.timeline import Timeline
from wearwatch.schema import MACHINE_NAME, RECORD_FIELDS, SENSORS, WARM_UP_ROWS, WINDOWS

# A gap longer than this between a machine's messages counts as a pause.
PAUSE_THRESHOLD = 200 * SECOND

NEWEST_FIRST = "instant_ms DESC, msg_offset DESC"
IS_FRESH = "(previous_instant IS NULL OR instant > previous_instant)"


def with_previous_instant(arrivals: Timeline) -> Timeline:
    """Add ``previous_instant``, the maximum event time of the machine's earlier arrivals, for use by ``IS_FRESH``."""
    return arrivals.scan({"previous_instant": scan_exclusive("max", "instant")})


def filter_fresh_records(records: DataFrame) -> DataFrame:
    """Keep records whose event time is later than that of every earlier arrival from the same machine."""
    arrivals = with_previous_instant(Timeline.of(records, ["machine"], ["msg_offset"]))
    return arrivals.rows.where(IS_FRESH).select(
        "msg_offset", *RECORD_FIELDS, "previous_instant"
    )


def newest_record(
    records: DataFrame, keys: Sequence[str], totals: dict[str, str]
) -> DataFrame:
    """Return each group's latest record by ``instant_ms``, then offset, along with the ``totals`` aggregates."""
    fields = [
        name
        for name in ("instant_ms", "msg_offset", *RECORD_FIELDS)
        if name not in keys
    ]
    latest_df = aggregate(
        records, keys, {"winner": f"max(struct({', '.join(fields)}))"} | totals
    )
    return latest_df.select(*keys, "winner.*", *totals).select(
        "msg_offset", *RECORD_FIELDS, "instant_ms", *totals
    )


def get_latest_records(records: DataFrame, limit: int = WARM_UP_ROWS) -> DataFrame:
    """Return the latest ``limit`` records per machine, ranked by ``recency`` (1 is the most recent)."""
    return top_n_per_group(records, ["machine"], NEWEST_FIRST, limit, rank="recency")


def get_machine_status(records: DataFrame, decimals: int = 2) -> DataFrame:
    """Return the latest reading of each machine past warm-up, with its rolling statistics rounded for display."""
    status_exprs = {
        name: f"min_by({name}, recency)" for name in ("instant", "tick", *SENSORS)
    }
    for window, stat, sensor in product(WINDOWS, ("mean", "std"), SENSORS):
        status_exprs[f"{sensor}_{stat}{window}"] = round_half_away(
            f"{stat}(if(recency <= {window}, {sensor}, NULL))", decimals
        )
    counts_df = aggregate(
        records, ["machine"], {"n_instants": "count(DISTINCT instant_ms)"}
    )
    warmed_up_df = counts_df.where(f"n_instants >= {WARM_UP_ROWS}")
    return warmed_up_df.join(
        aggregate(get_latest_records(records), ["machine"], status_exprs), "machine"
    )


def compute_feed_health(records: DataFrame) -> DataFrame:
    """Report stale, duplicate, miskeyed and missing message counts, pauses and the maximum delay per machine."""
    arrivals = Timeline.of(records, ["machine"], ["msg_offset"]).scan(
        {
            "previous_instant": scan_exclusive("max", "instant"),
            "previous_arrival": scan_exclusive("last", "received_at"),
        }
    )
    tick_span = "cast(max(tick) AS decimal(20)) - min(tick) + 1"
    return aggregate(
        arrivals.rows,
        ["machine"],
        {
            "n_records": "count(1)",
            "stale": f"count_if(NOT {IS_FRESH})",
            "repeats": "count(1) - count(DISTINCT instant_ms)",
            "wrong_keys": "count_if(NOT msg_key <=> machine)",
            "missing_ticks": f"try_cast({tick_span} - count(DISTINCT tick) AS bigint)",
            "max_delay_us": f"max({micros_between('instant', 'received_at')})",
            "pauses": f"count_if({micros_between('previous_arrival', 'received_at')} > {PAUSE_THRESHOLD})",
        },
    )


def compute_sensor_drift(
    records: DataFrame, telemetry_df: DataFrame, z_threshold: float = 3
) -> DataFrame:
    """Compare live readings with the historical baseline and count outliers, per machine and sensor."""
    baseline_exprs = {}
    live_exprs = {"live_n": "count(1)"}
    variants = []
    for sensor in SENSORS:
        value = finite_or_null(sensor)
        count_col, mean_col, std_col = (
            f"{sensor}_{name}" for name in ("n", "mean", "std")
        )
        baseline_exprs[count_col] = f"count({value})"
        # A constant sensor has zero standard deviation, so its mean must be exact for live values to match it.
        baseline_exprs[mean_col] = (
            f"if(min({value}) = max({value}), min({value}), avg({value}))"
        )
        baseline_exprs[std_col] = f"stddev_samp({value})"
        live_exprs |= {
            name: f"any_value({name})" for name in (count_col, mean_col, std_col)
        }
        live_exprs[f"{sensor}_live"] = f"avg({sensor})"
        live_exprs[f"{sensor}_outside"] = (
            f"sum(int(abs({sensor} - {mean_col}) > {z_threshold} * {std_col}))"
        )
        variants.append(
            {
                "sensor": f"'{sensor}'",
                "live_n": "live_n",
                "live_mean": f"{sensor}_live",
                "stored_n": f"coalesce({count_col}, 0)",
                "stored_mean": mean_col,
                "stored_std": std_col,
                "n_outside": f"{sensor}_outside",
            }
        )
    baselines_df = aggregate(
        telemetry_df.dropna(subset="machineid"), ["machineid"], baseline_exprs
    )
    baseline_lookup = Lookup(
        baselines_df.selectExpr(f"{MACHINE_NAME} AS machine", *baseline_exprs),
        ["machine"],
    )
    joined_df = baseline_lookup.join(records.select("machine", *SENSORS), "left")
    return explode_variants(
        aggregate(joined_df, ["machine"], live_exprs), ["machine"], variants
    )
