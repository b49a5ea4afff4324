"""Three definitions of the counters that track readings since each service and error.

Each definition is a ``ColumnPlan`` for ``Timeline.derive`` that adds one column per counter, named after
its flag with an optional prefix. ``tick`` is the timeline's row number column.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from wearwatch.functions.flags import has_flag
from wearwatch.operators.frames import aggregate, explode_variants
from wearwatch.operators.scans import ColumnPlan, scan_exclusive, scan_inclusive
from wearwatch.operators.timeline import Timeline
from wearwatch.schema import COUNTERS, WARM_UP_ROWS


def prior_event_counters(tick: str = "tick", prefix: str = "") -> ColumnPlan:
    """Build the training counters: rows since the latest strictly earlier flagged row, or since the start."""
    last_event_scans = {
        prefix + name: scan_exclusive("max", f"if({has_flag(name)}, {tick}, NULL)")
        for name in COUNTERS
    }
    return ColumnPlan(
        scans=last_event_scans,
        columns={
            column: f"{tick} - coalesce({column}, 0)" for column in last_event_scans
        },
    )


def legacy_counters(tick: str = "tick", prefix: str = "") -> ColumnPlan:
    """Build the counters older models were trained on, which a machine's final event does not reset.

    After the final event, the counter continues from the previous event, or stays 0 if there is none.
    """
    plan = ColumnPlan()
    for name in COUNTERS:
        column = prefix + name
        final_tick = f"final_{name}"
        plan.totals[final_tick] = f"max(if({has_flag(name)}, {tick}, NULL))"
        plan.scans[column] = scan_exclusive(
            "max", f"if({has_flag(name)} AND {tick} < {final_tick}, {tick}, NULL)"
        )
        plan.columns[column] = (
            f"coalesce({tick} - {column}, if({tick} > {final_tick}, 0, {tick}))"
        )
    return plan


def serving_counters(
    tick: str = "tick",
    prefix: str = "",
    start_tick: int = WARM_UP_ROWS,
    seed: Callable[[str], str] | None = None,
) -> ColumnPlan:
    """Build counters that match the streaming job: reset to 1 on a flagged row, otherwise increment by 1.

    Counters are initialized at ``start_tick`` to ``seed(counter)``, which defaults to the tick itself,
    ignoring any flags up to that point. Earlier rows and rows with a null tick get null.
    """
    plan = ColumnPlan()
    for name in COUNTERS:
        offset_expr = f"""CASE WHEN {tick} = {start_tick} THEN try_subtract({seed(name) if seed else tick}, {tick})
                        WHEN {tick} > {start_tick} AND {has_flag(name)} THEN 1 - {tick} END"""
        plan.scans[prefix + name] = scan_inclusive("last", offset_expr)
        plan.columns[prefix + name] = f"try_add({tick}, {prefix + name})"
    return plan


def compare_counter_definitions(history: Timeline) -> DataFrame:
    """Measure how often and by how much the three definitions differ after warm-up, per machine and counter."""
    timeline = history.derive(
        prior_event_counters(prefix="prior_"),
        legacy_counters(prefix="compat_"),
        serving_counters(prefix="serving_"),
    )
    metrics = {
        "n_rows": "count(1)",
        "serving_vs_prior": "count_if(serving_{0} != prior_{0})",
        "serving_vs_compat": "count_if(serving_{0} != compat_{0})",
        "compat_vs_prior": "count_if(compat_{0} != prior_{0})",
        "max_gap": "max(abs(serving_{0} - compat_{0}))",
    }
    totals_df = aggregate(
        timeline.rows.where(f"tick >= {WARM_UP_ROWS}"),
        ["machineid"],
        {
            f"{metric}_{name}": sql.format(name)
            for name in COUNTERS
            for metric, sql in metrics.items()
        },
    )
    return explode_variants(
        totals_df,
        ["machineid"],
        [
            {"counter": f"'{name}'"}
            | {metric: f"{metric}_{name}" for metric in metrics}
            for name in COUNTERS
        ],
    )
