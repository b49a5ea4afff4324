"""Jobs that inspect the deployed models, score stored history and evaluate the predictions.

``models`` is an optional model folder that overrides the model_files table.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wearwatch.models import inspection, promotion
from wearwatch.models.folder import load_models
from wearwatch.models.scoring import Scorer, prepare_scoring_inputs
from wearwatch.models.training import model_folder
from wearwatch.operators import evaluation, warnings
from wearwatch.operators.features import with_counters_and_labels
from wearwatch.operators.frames import aggregate, with_columns
from wearwatch.operators.machine_log import build_machine_history
from wearwatch.schema import MACHINE_NAME, WARM_UP_ROWS
from wearwatch.session import job, run_concurrently
from wearwatch.sources.scratch import tidy
from wearwatch.sources.tables import Fleet, read_fleet, read_table, table_path
from wearwatch.sources.versions import save_table

_FEATURE_TABLES = ("telemetry", "machines", "machine_errors", "maint")
_HISTORY_COLUMNS = ("machineid", "tick", "datetime")
_WITH_FLEET_TOTAL = {"machine": f"explode(array({MACHINE_NAME}, 'all'))"}


def _load_deployed_models(
    spark: SparkSession, data_dir: str, models: str | None
) -> DataFrame:
    return load_models(spark, models or table_path(data_dir, "model_files"))


def _with_machine_name(rows: DataFrame) -> DataFrame:
    return with_columns(rows, {"machine": MACHINE_NAME})


def _filter_machines_with_models(fleet: Fleet, models: DataFrame) -> Fleet:
    """Keep only machines that have a model, to avoid computing features that cannot be scored."""
    machines_df = _with_machine_name(fleet.machines.select("machineid").distinct())
    return fleet._replace(
        machines=machines_df.join(models.select("machine"), "machine", "left_semi")
    )


def _build_scorers_and_vectors(
    fleet: Fleet, models: Sequence[DataFrame], keep: Sequence[str], **row_filters
) -> tuple[list[Scorer], DataFrame]:
    history_df, *scorers = run_concurrently(
        fleet.machines.sparkSession,
        lambda: with_counters_and_labels(build_machine_history(fleet)),
        *(partial(Scorer, models_df) for models_df in models),
    )
    return prepare_scoring_inputs(history_df, scorers, keep, **row_filters)


def _score_fleet(
    fleet: Fleet, models: DataFrame, keep: Sequence[str], **row_filters
) -> DataFrame:
    [scorer], vectors_df = _build_scorers_and_vectors(
        fleet, [models], keep, **row_filters
    )
    return with_columns(
        scorer.score(vectors_df, keep, _with_machine_name(fleet.telemetry)),
        {"predicted": evaluation.PREDICTED_CLASS},
    )


def _get_labelled_predictions(
    spark: SparkSession,
    data_dir: str,
    models: str | None,
    *keep: str,
    where: str = "true",
) -> DataFrame:
    """Return the history rows that have a prediction, with their labels."""
    deployed_df = _load_deployed_models(spark, data_dir, models)
    fleet = _filter_machines_with_models(read_fleet(spark, data_dir), deployed_df)
    return _score_fleet(fleet, deployed_df, ("machineid", "label", *keep), where=where)


@job
def model_registry_load(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """List each deployed model with its size, its depth and whether its machine is in the machines table.

    Model file names must end in exactly ``.model``; the rest of the name identifies the machine.
    """
    machines_df = (
        _with_machine_name(read_table(spark, data_dir, "machines"))
        .selectExpr("machine", "true AS listed")
        .distinct()
    )
    return (
        inspection.model_sizes(_load_deployed_models(spark, data_dir, models))
        .join(machines_df, "machine", "left")
        .fillna(False)
    )


@job
def feature_importance(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Compute feature importance by gain, cover and frequency for each deployed model.

    Each metric is the feature's share of the total over all of the model's splits, so it sums to 1 per
    machine.
    """
    return inspection.importance(_load_deployed_models(spark, data_dir, models))


@job
def model_leaf_rules(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Extract decision rules from each deployed tree: the feature ranges that lead to each leaf.

    Returns one row per leaf and feature on its decision path. ``takes_missing`` indicates whether a missing
    value also follows that path.
    """
    return inspection.leaf_rules(_load_deployed_models(spark, data_dir, models))


@job
def model_dump_export(
    spark: SparkSession,
    data_dir: str,
    models: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export each deployed model as a ``.model`` text file for other tools or sites, and read the files back.

    Files are written to ``<output>/current``, and ``output`` can be used directly as a model folder.
    """
    return model_folder(spark, output).publish_files(
        _load_deployed_models(spark, data_dir, models)
    )


@job
@tidy
def model_promotion(
    spark: SparkSession,
    data_dir: str,
    models: str | None = None,
    candidates: str | None = None,
    release: str | None = None,
) -> DataFrame:
    """Evaluate retrained models against the deployed ones on all history, and release the better of each pair.

    ``candidates`` is an optional model folder that overrides the retrained_model_files table. A candidate is
    'untested' if there is no history, 'added' if there is no deployed model, 'replaced' if it misclassifies strictly
    fewer rows, and 'rejected' otherwise. The ``release`` model folder receives a file for each promoted candidate and
    for each deployed model that was not replaced.
    """
    retrained_df = load_models(
        spark, candidates or table_path(data_dir, "retrained_model_files")
    )
    fleet = _filter_machines_with_models(read_fleet(spark, data_dir), retrained_df)
    (challenger, champion), vectors_df = _build_scorers_and_vectors(
        fleet, [retrained_df, _load_deployed_models(spark, data_dir, models)], ["label"]
    )
    verdicts_df = save_table(
        promotion.evaluate_candidates(
            vectors_df, challenger, champion, _with_machine_name(fleet.telemetry)
        )
    )
    model_folder(spark, release).publish_files(
        promotion.apply_promotions(verdicts_df, challenger.models, champion.models)
    )
    return verdicts_df


@job
@tidy
def batch_score_history(
    spark: SparkSession,
    data_dir: str,
    models: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Score all stored history with each machine's model; rows without a model are kept unscored.

    Features are compared as 32-bit floats, and nulls follow each split's missing-value branch.
    ``predicted`` is 1 if the probability is above 0.5.
    """
    fleet = read_fleet(spark, data_dir, *_FEATURE_TABLES)
    return save_table(
        _score_fleet(
            fleet, _load_deployed_models(spark, data_dir, models), _HISTORY_COLUMNS
        ),
        output,
    )


@job
def prediction_contributions(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Compute per-feature contributions to each machine's latest prediction.

    A machine's contributions, including the 'bias' row, sum to the log-odds of its prediction.
    """
    deployed_df = _load_deployed_models(spark, data_dir, models)
    fleet = _filter_machines_with_models(
        read_fleet(spark, data_dir, *_FEATURE_TABLES), deployed_df
    )
    [scorer], latest_df = _build_scorers_and_vectors(
        fleet, [deployed_df], ("machineid", "tick"), last=1
    )
    return inspection.contributions(
        latest_df, scorer, _with_machine_name(fleet.machines)
    )


@job
def machines_at_risk(
    spark: SparkSession, data_dir: str, models: str | None = None, count: int = 20
) -> DataFrame:
    """List the machines whose latest reading has the highest predicted probability of failure.

    ``recent_warnings`` counts the predicted failures in a machine's last 36 ticks, which distinguishes a
    sustained alert from a transient one.
    """
    deployed_df = _load_deployed_models(spark, data_dir, models)
    fleet = _filter_machines_with_models(
        read_fleet(spark, data_dir, *_FEATURE_TABLES), deployed_df
    )
    return warnings.rank_machines_by_risk(
        _score_fleet(fleet, deployed_df, _HISTORY_COLUMNS, last=WARM_UP_ROWS), count
    )


@job
def alert_episodes(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Group consecutive failure predictions into alert episodes, and classify them as true or false alarms.

    An episode is confirmed if a failure occurs within 84 readings of one of its rows, and ongoing if it
    includes the machine's latest reading.
    """
    return warnings.build_warning_episodes(
        _get_labelled_predictions(spark, data_dir, models, "tick", "datetime", "length")
    )


@job
def failure_warning_lead(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Report whether the deployed model warned of each failure, and with what lead time.

    A warning is a predicted failure on the failing reading or one of the 84 before it. Lead time is measured
    from the earliest warning.
    """
    keep = (*_HISTORY_COLUMNS, "any_failure")
    fleet = read_fleet(spark, data_dir)
    deployed_df = _load_deployed_models(spark, data_dir, models)
    pre_failure_df = _score_fleet(
        fleet, deployed_df, keep, where="label = 1", from_tick=1
    )
    warm_up_mask_exprs = {
        name: f"if(tick >= {WARM_UP_ROWS}, {name}, NULL)"
        for name in ("prediction", "predicted")
    }
    return warnings.compute_warning_lead_times(
        with_columns(pre_failure_df, warm_up_mask_exprs)
    )


@job
def confusion_matrix(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Compute the 2x2 confusion matrix for each deployed model.

    Every machine with scored rows has all four cells, including those with a zero count.
    """
    return evaluation.compute_confusion_matrix(
        _get_labelled_predictions(spark, data_dir, models), ["machineid"]
    )


@job
def error_rate_by_day(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Compute the daily error rate of the deployed models.

    ``machine_error_rate`` is the macro average of the per-machine rates, so machines are weighted equally
    regardless of how often they report.
    """
    return evaluation.compute_daily_error_rates(
        _get_labelled_predictions(spark, data_dir, models, "datetime")
    )


@job
def binary_metrics(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Compute accuracy, kappa, sensitivity and related metrics, per machine and for 'all' machines.

    A failure is the positive class. A metric is null when its denominator is zero.
    """
    machine_counts_df = evaluation.compute_confusion_counts(
        _get_labelled_predictions(spark, data_dir, models), ["machineid"]
    )
    sum_exprs = {cell: f"sum({cell})" for cell in evaluation.CONFUSION_COUNT_EXPRS}
    return evaluation.with_classification_metrics(
        aggregate(
            with_columns(machine_counts_df, _WITH_FLEET_TOTAL), ["machine"], sum_exprs
        )
    )


@job
def positive_rows_listing(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """List the positive (pre-failure) rows with their predictions, for inspecting false negatives."""
    positives_df = _get_labelled_predictions(
        spark, data_dir, models, "tick", "ticks_to_failure", where="label = 1"
    )
    return positives_df.select(
        "machineid", "tick", "prediction", "predicted", "ticks_to_failure"
    )


@job
def threshold_sweep(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Show the trade-off between true and false positives across decision thresholds.

    Returns one row for each whole percent from 0 to 100, aggregated over the scored rows of all machines.
    """
    return evaluation.compute_threshold_counts(
        _get_labelled_predictions(spark, data_dir, models)
    )


@job
def score_auc(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Compute the area under the ROC curve (AUC), per machine and for 'all' machines.

    The AUC is exact, with ties counting as 0.5. It is null unless both classes are present.
    """
    return evaluation.compute_roc_auc(
        with_columns(
            _get_labelled_predictions(spark, data_dir, models), _WITH_FLEET_TOTAL
        ),
        ["machine"],
    )
