"""Exploratory summaries of fleet operation and failures, for use before modelling."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from wearwatch.functions.flags import has_flag
from wearwatch.functions.numbers import finite_or_null, safe_divide
from wearwatch.functions.times import HOUR, hours_between, micros_between
from wearwatch.operators.features import failure_labels
from wearwatch.operators.frames import (
    aggregate,
    top_n_per_group,
    explode_variants,
    with_columns,
)
from wearwatch.operators.machine_log import union_events, aggregate_event_flags
from wearwatch.operators.scans import scan_next_non_null
from wearwatch.operators.skew import measure_skew
from wearwatch.operators.timeline import Timeline
from wearwatch.schema import (
    COMPONENTS,
    ERRORS,
    FAILURES,
    FEATURES,
    LOOKAHEAD,
    MACHINE_NAME,
    SENSORS,
    SERVICES,
    WARM_UP_ROWS,
)
from wearwatch.sources.tables import Fleet

# Sketch sizes. Typical errors are 0.05% in rank for quantiles and 0.8% for distinct counts.
_KLL_SIZE = 2000
_THETA_SIZE_LOG2 = 14
_OPERATING_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
_AGE_BAND_YEARS = 5
_MAX_AGE_YEARS = 1000


def compute_daily_summary(flagged_df: DataFrame) -> DataFrame:
    """Compute each sensor's mean, min and max, and the flagged reading counts, per machine and date."""
    agg_exprs = {"readings": "count(1)"}
    for sensor in SENSORS:
        agg_exprs |= {
            f"{sensor}_{stat}": f"{stat}({finite_or_null(sensor)})"
            for stat in ("mean", "min", "max")
        }
    for event_type, flags in {
        "error": ERRORS,
        "service": SERVICES,
        "failure": FAILURES,
    }.items():
        agg_exprs[f"{event_type}_rows"] = f"count_if({has_flag(*flags)})"
    dated_df = with_columns(
        flagged_df.where("datetime IS NOT NULL"), {"log_date": "date(datetime)"}
    )
    return aggregate(dated_df, ["machineid", "log_date"], agg_exprs)


def compute_failure_rates(fleet: Fleet) -> DataFrame:
    """Compute failures per active day by machine model and age band, deduplicating machines by highest age."""
    cleaned_df = with_columns(
        fleet.machines.dropna(subset="machineid"),
        {"age": f"if(age BETWEEN 0 AND {_MAX_AGE_YEARS}, age, NULL)"},
    )
    age_band = (
        f"coalesce(int(floor(age) div {_AGE_BAND_YEARS} * {_AGE_BAND_YEARS}), -1)"
    )
    machines_df = top_n_per_group(
        cleaned_df, ["machineid"], "age DESC NULLS LAST, model NULLS LAST", 1
    )
    days_df = fleet.telemetry.selectExpr("machineid", "date(datetime) AS day").dropna()
    usage_df = aggregate(days_df, ["machineid"], {"days": "count(DISTINCT day)"})
    failures_df = fleet.failures.dropna().where(f"failure IN {COMPONENTS}").distinct()
    failure_counts_df = aggregate(failures_df, ["machineid"], {"failed": "count(1)"})
    totals_df = aggregate(
        with_columns(machines_df, {"age_band": age_band})
        .join(usage_df, "machineid", "left")
        .join(failure_counts_df, "machineid", "left"),
        ["model", "age_band"],
        {
            "n_machines": "count(1)",
            "machine_days": "coalesce(sum(days), 0)",
            "n_failures": "coalesce(sum(failed), 0)",
        },
    )
    return with_columns(
        totals_df, {"failures_per_day": safe_divide("n_failures", "machine_days")}
    )


def summarize_failures_after_errors(
    fleet: Fleet, horizon_hours: int = LOOKAHEAD
) -> DataFrame:
    """Summarize how often and how soon each component fails within ``horizon_hours`` of each error type."""
    skew = measure_skew(union_events(fleet).dropna(), ["machineid"])
    timeline = Timeline.of(
        aggregate_event_flags(fleet), ["machineid"], ["datetime"], heat=skew
    )
    timeline = timeline.scan(
        {
            failure: scan_next_non_null(f"if({has_flag(failure)}, datetime, NULL)")
            for failure in FAILURES
        }
    )
    times_to_failure = timeline.with_columns(
        {
            failure: f"if({has_flag(failure)}, 0, {micros_between('datetime', failure)})"
            for failure in FAILURES
        }
    )
    agg_exprs, variants = {}, []
    for error in ERRORS:
        agg_exprs[f"n_{error}"] = f"count_if({has_flag(error)})"
        for component, failure in zip(COMPONENTS, FAILURES):
            suffix = f"{error}_{component}"
            lead_time = f"if({has_flag(error)} AND {failure} <= {horizon_hours * HOUR}, {failure}, NULL)"
            agg_exprs |= {
                f"n_{suffix}": f"count({lead_time})",
                f"hours_{suffix}": f"avg({lead_time}) / {HOUR}",
            }
            variants.append(
                {
                    "errorid": f"'{error}'",
                    "comp": f"'{component}'",
                    "n_errors": f"n_{error}",
                    "n_followed": f"n_{suffix}",
                    "followed_share": safe_divide(f"n_{suffix}", f"n_{error}"),
                    "mean_hours": f"hours_{suffix}",
                }
            )
    return explode_variants(
        aggregate(times_to_failure.rows, [], agg_exprs), [], variants
    )


def compute_pre_failure_means(
    history: Timeline, lookahead: int = LOOKAHEAD
) -> DataFrame:
    """Compute mean sensor values by component and number of readings until its next failure."""
    variants = [
        {"comp": f"'{component}'", "distance": f"ticks_to_failure{number}"}
        for number, component in enumerate(COMPONENTS, 1)
    ]
    labelled_df = history.derive(failure_labels(per_component=True)).rows
    pre_failure_df = explode_variants(labelled_df, SENSORS, variants).where(
        f"distance <= {lookahead}"
    )
    return aggregate(
        with_columns(pre_failure_df, {"ticks_before": "int(distance)"}),
        ["comp", "ticks_before"],
        {"readings": "count(1)"}
        | {f"{sensor}_mean": f"avg({finite_or_null(sensor)})" for sensor in SENSORS},
    )


def compute_service_lifetimes(fleet: Fleet) -> DataFrame:
    """Compute the time from each service to the same component's next failure or service."""
    variants = [
        {
            "comp": f"'{component}'",
            "serviced": has_flag(service),
            "failed": has_flag(failure),
        }
        for component, service, failure in zip(COMPONENTS, SERVICES, FAILURES)
    ]
    events_df = explode_variants(
        aggregate_event_flags(fleet), ["machineid", "datetime"], variants
    ).where("serviced OR failed")
    timeline = Timeline.of(events_df, ["machineid", "comp"], ["datetime"])
    intervals_df = timeline.scan(
        {
            "ended_at": scan_next_non_null("datetime"),
            "fails": scan_next_non_null("failed"),
        }
    ).rows
    return intervals_df.where("serviced").selectExpr(
        "machineid",
        "comp",
        "datetime AS serviced_at",
        "ended_at",
        "CASE WHEN fails THEN 'failure' WHEN NOT fails THEN 'service' ELSE 'open' END AS outcome",
        f"{hours_between('datetime', 'ended_at')} AS hours",
    )


def _quantile_sketches(
    value_exprs: dict[str, str], quantiles: Iterable[float]
) -> dict[str, str]:
    """Build aggregates for each named expression's exact count (``n_``) and approximate quantiles (``q_``)."""
    quantile_array = f"array({', '.join(f'{quantile}D' for quantile in quantiles)})"
    agg_exprs = {}
    for name, value in value_exprs.items():
        estimates = f"kll_sketch_get_quantile_double(kll_sketch_agg_double({value}, {_KLL_SIZE}), {quantile_array})"
        agg_exprs |= {
            f"n_{name}": f"count({value})",
            f"q_{name}": f"if(count({value}) > 0, {estimates}, NULL)",
        }
    return agg_exprs


def estimate_operating_ranges(telemetry_df: DataFrame) -> DataFrame:
    """Estimate quantiles of the finite readings per machine and sensor."""
    sketch_exprs = _quantile_sketches(
        {sensor: finite_or_null(sensor) for sensor in SENSORS},
        _OPERATING_QUANTILES.values(),
    )
    variants = [
        {"sensor": f"'{sensor}'", "n_values": f"n_{sensor}"}
        | {
            name: f"q_{sensor}[{index}]"
            for index, name in enumerate(_OPERATING_QUANTILES)
        }
        for sensor in SENSORS
    ]
    per_machine_df = aggregate(
        telemetry_df.dropna(subset="machineid"), ["machineid"], sketch_exprs
    )
    return explode_variants(per_machine_df, ["machineid"], variants).where(
        "n_values > 0"
    )


def estimate_feature_deciles(training_df: DataFrame) -> DataFrame:
    """Estimate the deciles of every feature per label."""
    value_exprs = {feature: f"double({feature})" for feature in FEATURES}
    per_label_df = aggregate(
        training_df,
        ["label"],
        _quantile_sketches(value_exprs, [decile / 10 for decile in range(1, 10)]),
    )
    variants = [
        {"feature": f"'{name}'", "n_values": f"n_{name}", "deciles": f"q_{name}"}
        for name in FEATURES
    ]
    deciles_df = explode_variants(per_label_df, ["label"], variants).selectExpr(
        "*", "posexplode(deciles) AS (place, estimate)"
    )
    return deciles_df.selectExpr(
        "feature", "label", "place + 1 AS decile", "n_values", "estimate"
    )


def estimate_active_machines(telemetry_df: DataFrame) -> DataFrame:
    """Estimate the number of distinct machines reporting on each date and in its trailing 7-day window.

    Only one sketch per task and date is shuffled. A theta sketch union keeps the smallest hashes across
    all inputs, so the estimates are unaffected by row order or duplicates.
    """

    def distinct_count_expr(sketch: str) -> str:
        return f"theta_sketch_estimate(theta_union_agg({sketch}, {_THETA_SIZE_LOG2}))"

    dated_df = telemetry_df.selectExpr("machineid", "date(datetime) AS day").dropna()
    daily_df = aggregate(
        dated_df,
        ["day"],
        {
            "rows": "count(1)",
            "seen": f"theta_sketch_agg(machineid, {_THETA_SIZE_LOG2})",
        },
    )
    return aggregate(
        with_columns(
            daily_df,
            {
                "log_date": "explode(transform(sequence(0, 6), later -> date_add(day, later)))"
            },
        ),
        ["log_date"],
        {
            "readings": "sum(if(log_date = day, rows, 0))",
            "machines_day": distinct_count_expr("if(log_date = day, seen, NULL)"),
            "machines_week": distinct_count_expr("seen"),
        },
    ).where("readings > 0")


def summarize_readiness(
    machines_df: DataFrame, history: Timeline, models_df: DataFrame
) -> DataFrame:
    """Report how much labelled history each registered machine has and whether it has a deployed model."""
    count_exprs = {
        "history_rows": "count(1)",
        "failure_rows": "count_if(any_failure = 1)",
        "training_rows": f"count_if(tick >= {WARM_UP_ROWS})",
        "positives": f"count_if(tick >= {WARM_UP_ROWS} AND label = 1)",
    }
    machine_ids_df = machines_df.select("machineid").dropna().distinct()
    labelled_df = history.derive(failure_labels()).rows
    counts_df = machine_ids_df.join(
        aggregate(labelled_df, ["machineid"], count_exprs), "machineid", "left"
    ).fillna(0)
    deployed_df = models_df.selectExpr("machine", "true AS deployed").distinct()
    return (
        with_columns(counts_df, {"machine": MACHINE_NAME})
        .join(deployed_df, "machine", "left")
        .selectExpr(
            "machineid",
            *count_exprs,
            "positives > 0 AND positives < training_rows AS trainable",
            "deployed IS NOT NULL AS has_model",
        )
    )
