"""Maintenance reports built from scored history: risk rankings, warning episodes and lead times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch.functions.times import hours_between
from wearwatch.operators.frames import aggregate
from wearwatch.operators.timeline import Timeline
from wearwatch.schema import LOOKAHEAD
from wearwatch.sources.scratch import materialize


def rank_machines_by_risk(recent_scores: DataFrame, top_n: int) -> DataFrame:
    """Rank the top ``top_n`` machines by their latest prediction, counting the warnings among the given rows."""
    latest_exprs = {
        name: f"max_by({name}, tick)" for name in ("tick", "datetime", "prediction")
    }
    machines = aggregate(
        recent_scores,
        ["machineid"],
        latest_exprs | {"recent_warnings": "count_if(predicted = 1)"},
    )
    top_machines = machines.orderBy(F.desc("prediction"), "machineid").limit(top_n)
    return top_machines.selectExpr(
        "row_number() OVER (ORDER BY prediction DESC, machineid) AS place", "*"
    )


def build_warning_episodes(scored_df: DataFrame) -> DataFrame:
    """Merge each run of consecutive warnings into one row.

    Uses gaps and islands: tick minus the warning's row number is constant within a run and identifies it.
    """
    columns = (
        "machineid",
        "tick",
        "datetime",
        "prediction",
        "label",
        "tick = length AS is_last",
    )
    warnings_df = materialize(scored_df.where("predicted = 1").selectExpr(*columns))
    timeline = Timeline.of(warnings_df, ["machineid"], ["tick"]).with_columns(
        {"run": "tick - position"}
    )
    return aggregate(
        timeline.rows,
        ["machineid", "run"],
        {
            "first_tick": "min(tick)",
            "last_tick": "max(tick)",
            "started_at": "min(datetime)",
            "ended_at": "max(datetime)",
            "peak": "max(prediction)",
            "confirmed": "bool_or(label = 1)",
            "ongoing": "bool_or(is_last)",
        },
    ).drop("run")


def compute_warning_lead_times(
    positives_df: DataFrame, lookahead: int = LOOKAHEAD
) -> DataFrame:
    """Count the scored rows and warnings leading up to each failure, and compute the earliest warning's lead time.

    ``positives_df`` holds the scored rows with label 1, which are the only rows needed.
    """

    def build_lead_time_exprs(over_clause: str) -> dict[str, str]:
        return {
            "n_scored": f"count(prediction) {over_clause}",
            "n_warnings": f"count(nullif(predicted, 0)) {over_clause}",
            "lead_ticks": f"tick - min(if(predicted = 1, tick, NULL)) {over_clause}",
            "lead_hours": hours_between(
                f"min(if(predicted = 1, datetime, NULL)) {over_clause}", "datetime"
            ),
        }

    timeline = Timeline.of(materialize(positives_df), ["machineid"], ["tick"]).nearby(
        lookahead, build_lead_time_exprs
    )
    return timeline.rows.where("any_failure = 1").select(
        "machineid",
        "tick",
        "datetime",
        "n_scored",
        "n_warnings",
        "lead_ticks",
        "lead_hours",
    )
