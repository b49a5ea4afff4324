"""Build the 36 features and the look-ahead labels from a machine's history."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from wearwatch.functions.flags import has_flag
from wearwatch.operators.counters import prior_event_counters
from wearwatch.operators.rolling import rolling_statistics, compute_rolling_vectors
from wearwatch.operators.scans import ColumnPlan, scan_next_non_null
from wearwatch.operators.timeline import Timeline
from wearwatch.schema import (
    COUNTERS,
    FAILURES,
    LOOKAHEAD,
    MACHINE_NAME,
    SENSORS,
    WARM_UP_ROWS,
    WINDOWS,
    statistic_names,
)

COMPONENT_LABELS = tuple(f"label{number}" for number in range(1, len(FAILURES) + 1))


def failure_labels(
    tick: str = "tick", lookahead: int = LOOKAHEAD, per_component: bool = False
) -> ColumnPlan:
    """Build a column plan for ``any_failure``, ``ticks_to_failure`` and ``label``.

    ``ticks_to_failure`` is the distance to the nearest failure at or after the current row; ``label`` is 1 if
    it is at most ``lookahead``. ``per_component`` also adds both columns for each component, suffixed 1 to 4.
    """
    component_flags = (
        {str(number): [flag] for number, flag in enumerate(FAILURES, 1)}
        if per_component
        else {}
    )
    plan = ColumnPlan(columns={"any_failure": f"int({has_flag(*FAILURES)})"})
    for suffix, flags in {"": FAILURES, **component_flags}.items():
        ticks_to_failure = f"if({has_flag(*flags)}, 0, next_failure{suffix} - {tick})"
        plan.scans[f"next_failure{suffix}"] = scan_next_non_null(
            f"if({has_flag(*flags)}, {tick}, NULL)"
        )
        plan.columns[f"ticks_to_failure{suffix}"] = ticks_to_failure
        plan.columns[f"label{suffix}"] = f"if({ticks_to_failure} <= {lookahead}, 1, 0)"
    return plan


def build_training_set(
    history: Timeline,
    build_counters: Callable[[str], ColumnPlan] = prior_event_counters,
    lookahead: int = LOOKAHEAD,
    windows: Sequence[int] = WINDOWS,
    change_condition: str | None = None,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the features, in model order, and the label for each key's rows that have full windows.

    ``change_condition`` must be true from some row of each key through its last row. If given, only those rows
    and the earlier rows whose look-ahead window includes them are computed. ``extra_cols`` are passed through.
    """
    tick = history.position
    id_cols = (*history.keys, history.position)
    warm_up = max(windows)
    plans = [build_counters(tick), failure_labels(tick, lookahead)]
    condition = f"{tick} >= {warm_up}"
    if change_condition is None:
        timeline = history.derive(*plans)
    else:
        distance = f"if({change_condition}, 0, next_change - {tick})"
        timeline = history.derive(
            *plans,
            ColumnPlan(
                scans={
                    "next_change": scan_next_non_null(
                        f"if({change_condition}, {tick}, NULL)"
                    )
                }
            ),
        )
        timeline = timeline.trim(f"{distance} < {lookahead + warm_up}")
        condition = f"{condition} AND {distance} <= {lookahead}"
    features_df = rolling_statistics(
        timeline,
        [*id_cols, *SENSORS, *COUNTERS, "label", *extra_cols],
        condition,
        windows,
    )
    return features_df.selectExpr(
        *id_cols, *SENSORS, *statistic_names(windows), *COUNTERS, "label", *extra_cols
    )


def with_counters_and_labels(
    history: Timeline,
    *plans: ColumnPlan,
    lookahead: int = LOOKAHEAD,
    per_component: bool = False,
) -> Timeline:
    """Prepare a history for ``build_feature_vectors`` by adding counters, labels, ``machine`` and the columns of ``plans``."""
    machine_name_plan = ColumnPlan(columns={"machine": MACHINE_NAME})
    return history.derive(
        prior_event_counters(),
        failure_labels("tick", lookahead, per_component),
        machine_name_plan,
        *plans,
    )


def select_history(
    timeline: Timeline,
    where: str = "true",
    from_tick: int = WARM_UP_ROWS,
    last: int | None = None,
) -> tuple[Timeline, str]:
    """Return the prepared history needed for the selected rows' features, and the condition that selects those rows.

    If ``last`` is given, the selection is limited to that many trailing rows per machine.
    """
    condition = f"tick >= {from_tick} AND ({where})"
    if last is None:
        return timeline, condition
    return (
        timeline.trim(f"tick > length - {last + WARM_UP_ROWS - 1}"),
        f"{condition} AND tick > length - {last}",
    )


def build_feature_vectors(
    timeline: Timeline, keep_cols: Sequence[str], **selection
) -> DataFrame:
    """Return ``keep_cols`` and the packed ``features`` vector for the rows selected by ``select_history``."""
    timeline, condition = select_history(timeline, **selection)
    return compute_rolling_vectors(timeline, keep_cols, condition)
