"""Evaluate predictions against labels. Input rows have ``label`` (0/1) and ``prediction`` (a probability)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wearwatch.functions.numbers import safe_divide
from wearwatch.operators.frames import (
    aggregate,
    union_all,
    explode_variants,
    with_columns,
)
from wearwatch.operators.scans import scan_exclusive
from wearwatch.operators.timeline import Timeline
from wearwatch.schema import DECISION_THRESHOLD
from wearwatch.sources.scratch import materialize

PREDICTED_CLASS = f"int(prediction > {DECISION_THRESHOLD})"
ERROR_RATE = safe_divide("fp + fn", "tp + fp + fn + tn")

# The (label, predicted class) pair for each confusion matrix cell.
_CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
CONFUSION_COUNT_EXPRS = {
    cell: f"count_if(label = {label} AND {PREDICTED_CLASS} = {predicted})"
    for cell, (label, predicted) in _CONFUSION_CELLS.items()
}
_MIN_PROBABILITY = 1e-15


def compute_confusion_counts(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return aggregate(scored_df, keys, CONFUSION_COUNT_EXPRS)


def compute_confusion_matrix(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return four rows per group, one per (label, predicted class) pair, including zero counts."""
    cells = [
        {"label": label, "predicted": predicted, "n_rows": cell}
        for cell, (label, predicted) in _CONFUSION_CELLS.items()
    ]
    return explode_variants(compute_confusion_counts(scored_df, keys), keys, cells)


def with_classification_metrics(counts_df: DataFrame) -> DataFrame:
    """Add the metrics derived from tp, fp, fn and tn. Undefined metrics are null."""
    total = "tp + fp + fn + tn"
    sensitivity = safe_divide("tp", "tp + fn")
    specificity = safe_divide("tn", "tn + fp")
    return with_columns(
        counts_df,
        {
            "accuracy": safe_divide("tp + tn", total),
            "no_information_rate": safe_divide("greatest(tp + fn, tn + fp)", total),
            "kappa": safe_divide(
                "2 * (double(tp) * tn - double(fp) * fn)",
                "double(tp + fp) * (fp + tn) + double(tp + fn) * (fn + tn)",
            ),
            "sensitivity": sensitivity,
            "specificity": specificity,
            "ppv": safe_divide("tp", "tp + fp"),
            "npv": safe_divide("tn", "tn + fn"),
            "prevalence": safe_divide("tp + fn", total),
            "detection_rate": safe_divide("tp", total),
            "detection_prevalence": safe_divide("tp + fp", total),
            "balanced_accuracy": f"({sensitivity} + {specificity}) / 2",
        },
    )


def compute_loss_metrics(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the row count, positive count, misclassification rate and mean log loss per group."""
    true_class_prob = "if(label = 1, prediction, 1 - prediction)"
    return aggregate(
        scored_df,
        keys,
        {
            "n_rows": "count(1)",
            "positives": "count_if(label = 1)",
            "error_rate": f"avg(int({PREDICTED_CLASS} != label))",
            "log_loss": f"avg(if(prediction IS NULL, NULL, -ln(greatest({true_class_prob}, {_MIN_PROBABILITY}))))",
        },
    )


def compute_daily_error_rates(scored_df: DataFrame) -> DataFrame:
    """Compute the daily error rate, both over all rows and macro-averaged over machines."""
    per_machine_df = aggregate(
        with_columns(scored_df, {"log_date": "date(datetime)"}),
        ["log_date", "machineid"],
        {"rows": "count(1)", "wrong": f"count_if({PREDICTED_CLASS} != label)"},
    )
    return aggregate(
        per_machine_df,
        ["log_date"],
        {
            "n_rows": "sum(rows)",
            "n_machines": "count(1)",
            "n_wrong": "sum(wrong)",
            "error_rate": "sum(wrong) / sum(rows)",
            "machine_error_rate": "avg(wrong / rows)",
        },
    )


def compute_threshold_counts(scored_df: DataFrame) -> DataFrame:
    """Compute confusion counts at every whole-percent decision threshold from 0 to 100.

    Each row is bucketed once, under the lowest threshold it does not exceed. A cumulative sum over
    the 101 buckets then gives the counts at every threshold.
    """
    rounded_pct = "int(rint(prediction * 100))"
    bucketed_df = scored_df.selectExpr(
        f"{rounded_pct} + int(prediction > {rounded_pct} / 100D) AS threshold_pct",
        "label",
    )
    thresholds_df = scored_df.sparkSession.range(0, 101, numPartitions=1).selectExpr(
        "int(id) AS threshold_pct"
    )
    label_counts_df = aggregate(
        bucketed_df.unionByName(thresholds_df, allowMissingColumns=True),
        ["threshold_pct"],
        {"positives": "count_if(label = 1)", "negatives": "count_if(label = 0)"},
    )
    cumulative_window = "OVER (ORDER BY threshold_pct)"
    counts_df = label_counts_df.selectExpr(
        "threshold_pct",
        f"sum(positives) OVER () - sum(positives) {cumulative_window} AS tp",
        f"sum(negatives) OVER () - sum(negatives) {cumulative_window} AS fp",
        f"sum(positives) {cumulative_window} AS fn",
        f"sum(negatives) {cumulative_window} AS tn",
    )
    return with_columns(
        counts_df,
        {
            "ppv": safe_divide("tp", "tp + fp"),
            "sensitivity": safe_divide("tp", "tp + fn"),
        },
    )


def compute_roc_auc(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC per group, counting ties as half. The AUC is null if either class is missing.

    Rows are counted per distinct prediction. A cumulative sum then gives the number of negatives
    ranked below each positive, avoiding pairwise comparisons.
    """
    count_exprs = {"ones": "count_if(label = 1)", "zeros": "count_if(label = 0)"}
    counts_df = materialize(
        aggregate(
            scored_df.where("prediction IS NOT NULL"),
            [*keys, "prediction"],
            count_exprs,
        )
    )
    ranked = Timeline.of(counts_df, keys, ["prediction"]).scan(
        {"lower": scan_exclusive("sum", "zeros")}
    )
    u_statistic = "sum(ones * (coalesce(lower, 0) + zeros / 2))"
    return aggregate(
        ranked.rows,
        keys,
        {
            "positives": "sum(ones)",
            "negatives": "sum(zeros)",
            "auc": safe_divide(u_statistic, "double(sum(ones)) * sum(zeros)"),
        },
    )


def compare_predictions(
    batch_df: DataFrame, stream_df: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Reconcile batch and streaming predictions by machine and tick, keeping unmatched rows from both sides."""
    offline_df = batch_df.selectExpr(
        "machine", "tick", "prediction AS batch_prediction"
    )
    online_df = stream_df.selectExpr(
        "machine", "tick", "instant", "prediction AS stream_prediction"
    )
    # A stuck tick skews the join key. AQE can split skewed partitions in these joins, but not in a full outer join.
    keys = ["machine", "tick"]
    # Both joins read the same rows, so they reuse one shuffle. Rows with a null join key never match anyway.
    has_key = "machine IS NOT NULL AND tick IS NOT NULL"
    keyed_df = offline_df.where(has_key)
    null_key_df = offline_df.where(f"NOT ({has_key})")
    stream_keys_df = online_df.selectExpr(*keys, "true AS in_stream").distinct()
    unmatched_df = keyed_df.join(stream_keys_df, keys, "left").where(
        "in_stream IS NULL"
    )
    joined_df = online_df.join(keyed_df.alias("offline"), keys, "left").selectExpr(
        "*", "offline.tick AS in_batch"
    )
    combined_df = union_all([joined_df, unmatched_df, null_key_df])
    status = f"""CASE WHEN instant IS NULL THEN 'batch_only'
                      WHEN in_batch IS NULL THEN 'stream_only'
                      WHEN batch_prediction IS NULL OR stream_prediction IS NULL THEN 'unscored'
                      WHEN abs(batch_prediction - stream_prediction) <= {tolerance} THEN 'same'
                      ELSE 'different' END"""
    return combined_df.selectExpr(
        *keys, "instant", "batch_prediction", "stream_prediction", f"{status} AS status"
    )
