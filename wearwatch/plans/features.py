"""Jobs that build features, event counters, labels and the training table."""

from pyspark.sql import DataFrame, SparkSession

from wearwatch.models.folder import load_models
from wearwatch.operators import counters, exploration
from wearwatch.operators.features import (
    COMPONENT_LABELS,
    failure_labels,
    build_training_set,
)
from wearwatch.operators.history_lines import (
    accepted_lines,
    line_records,
    parse_lines,
    rejected_lines,
)
from wearwatch.operators.hourly import compute_time_window_statistics
from wearwatch.operators.machine_log import build_machine_history
from wearwatch.operators.messages import build_backfill_messages
from wearwatch.operators.rolling import rolling_statistics
from wearwatch.operators.split import RandomSplit
from wearwatch.operators.timeline import Timeline
from wearwatch.schema import COUNTERS, FEATURES, LOOKAHEAD, WARM_UP_ROWS, WINDOWS
from wearwatch.session import job
from wearwatch.sources.history_files import read_history_lines
from wearwatch.sources.scratch import materialize, new_scratch_path, tidy
from wearwatch.sources.tables import read_fleet, read_table, table_path, write_parquet
from wearwatch.sources.topics import open_topic
from wearwatch.sources.versions import VersionStore, save_table


def _load_history(spark: SparkSession, data_dir: str, *events: str) -> Timeline:
    return build_machine_history(
        read_fleet(spark, data_dir, "telemetry", "machines", *events)
    )


def _load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_training_set(build_machine_history(read_fleet(spark, data_dir)))


@job
@tidy
def training_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    windows: list[int] | None = None,
    lookahead: int = LOOKAHEAD,
    legacy_counters: bool = False,
) -> DataFrame:
    """Write the training table: 36 features and a look-ahead failure label per machine and tick, from tick 36.

    A feature is null if it depends on a missing or non-finite value. Features never use future rows. The
    label is 1 if the current row or any of the next ``lookahead`` rows has a failure. The built-in models
    expect windows of 12, 24 and 36 readings, so override ``windows`` only for experiments with external tools.
    """
    history = build_machine_history(read_fleet(spark, data_dir))
    counter_fn = (
        counters.legacy_counters if legacy_counters else counters.prior_event_counters
    )
    return save_table(
        build_training_set(history, counter_fn, lookahead, windows or WINDOWS), output
    )


@job
def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's rolling mean and standard deviation over a machine's last 12, 24 and 36 readings.

    All history rows are retained. A statistic is null until its window is full, and whenever the window
    contains a missing or non-finite value.
    """
    return rolling_statistics(
        _load_history(spark, data_dir), ["machineid", "tick", "datetime"]
    )


@job
def rolling_features_by_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling sensor statistics over 12-, 24- and 36-hour windows.

    Time-based windows suit data with outages or high sampling rates. Returns one row per machine and reading
    timestamp, including unregistered machines. Window frames exclude their start and include their end.
    Missing and non-finite values are ignored.
    """
    return compute_time_window_statistics(read_table(spark, data_dir, "telemetry"))


@job
def time_since_prior_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each machine's readings since the previous maintenance (per component) and error (per type).

    A flagged row still counts from the preceding event, and the counter resets to 1 on the next row. The
    training table uses these counters.
    """
    with_counters = _load_history(spark, data_dir, "machine_errors", "maint").derive(
        counters.prior_event_counters()
    )
    return with_counters.rows.select("machineid", "tick", *COUNTERS)


@job
def time_since_training_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the legacy event counters for compatibility with models trained on them.

    Known quirks are preserved: a machine's last event of a given type never resets the counter, and if that
    type occurs only once, the counter stays at 0 after the event.
    """
    with_counters = _load_history(spark, data_dir, "machine_errors", "maint").derive(
        counters.legacy_counters()
    )
    return with_counters.rows.select("machineid", "tick", *COUNTERS)


@job
def time_since_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the streaming job's event counters from historical data.

    All counters start at 36 at tick 36, regardless of earlier events. From then on, a counter resets to 1 on
    the flagged row itself.
    """
    with_counters = _load_history(spark, data_dir, "machine_errors", "maint").derive(
        counters.serving_counters()
    )
    return with_counters.rows.where(f"tick >= {WARM_UP_ROWS}").select(
        "machineid", "tick", *COUNTERS
    )


@job
def counter_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew in each machine's event counters.

    Counters are defined differently in training and serving. Returns eight rows per machine, with the number
    of ticks at which each pair of definitions differs.
    """
    return counters.compare_counter_definitions(
        _load_history(spark, data_dir, "machine_errors", "maint")
    )


@job
def failure_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each reading by whether a failure occurs within 84 readings, overall and per component.

    ``ticks_to_failure`` is the uncapped number of ticks until the next failure, or null if there is none.
    """
    labelled_history = _load_history(spark, data_dir, "failures").derive(
        failure_labels(per_component=True)
    )
    return labelled_history.rows.select(
        "machineid",
        "tick",
        "any_failure",
        "label",
        *COMPONENT_LABELS,
        "ticks_to_failure",
    )


@job
def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a single-precision feature vector per training row, in model input order, for external tools.

    Missing features remain in position as null elements and are counted in ``n_missing``.
    """
    vector_elements = ", ".join(f"float({feature})" for feature in FEATURES)
    null_count_expr = " + ".join(f"int({feature} IS NULL)" for feature in FEATURES)
    return _load_training_rows(spark, data_dir).selectExpr(
        "machineid",
        "tick",
        f"array({vector_elements}) AS features",
        f"{null_count_expr} AS n_missing",
        "label",
    )


@job
def stratified_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the fleet's labelled rows 80/20, stratified by label, and write them partitioned by split.

    Proportions are exact for each label. Sampling uses a fixed seed, so the same input gives the same split.
    """
    labelled_df = (
        _load_history(spark, data_dir, "failures")
        .derive(failure_labels())
        .rows.where(f"tick >= {WARM_UP_ROWS}")
    )
    split_df = RandomSplit().of_rows(
        materialize(labelled_df.select("machineid", "tick", "label")), ["label"]
    )
    with VersionStore(
        spark, output or new_scratch_path(spark, "split")
    ).publish() as version:
        write_parquet(split_df, f"{version.path}/rows", "split")
    return spark.read.schema(split_df.schema).parquet(f"{version.path}/rows")


@job
def training_readiness(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Report whether each registered machine has usable training data and a deployed model.

    A machine is trainable if its rows from tick 36 onward contain both label classes.
    """
    deployed_models = load_models(spark, models or table_path(data_dir, "model_files"))
    history = _load_history(spark, data_dir, "failures")
    return exploration.summarize_readiness(
        read_table(spark, data_dir, "machines"), history, deployed_models
    )


@job
def feature_deciles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate deciles by label to show which features separate healthy and pre-failure rows.

    Returns nine rows per feature and label, estimated from a quantile sketch of the non-null values.
    """
    return exploration.estimate_feature_deciles(_load_training_rows(spark, data_dir))


def _read_accepted_lines(
    spark: SparkSession, location: str, quarantine: str | None, strict: bool
) -> DataFrame:
    parsed_df = materialize(parse_lines(read_history_lines(spark, location)))
    rejected_df = save_table(rejected_lines(parsed_df), quarantine)
    if strict and (first_rejected := rejected_df.orderBy("machine", "line_no").first()):
        raise ValueError(
            f"line {first_rejected.line_no} in the file of {first_rejected.machine} is unreadable"
        )
    return accepted_lines(parsed_df)


@job
def history_file_records(
    spark: SparkSession,
    data_dir: str,
    files: str | None = None,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse per-machine CSV files into sensor records by column name, and quarantine malformed lines.

    Set ``files`` to a directory of CSV files or a history export to override the history_files table. With
    ``strict``, a malformed line fails the job.
    """
    return line_records(
        _read_accepted_lines(
            spark, files or table_path(data_dir, "history_files"), quarantine, strict
        )
    )


@job
def history_file_messages(
    spark: SparkSession,
    data_dir: str,
    files: str | None = None,
    output: str | None = None,
    brokers: str | None = None,
) -> DataFrame:
    """Publish per-machine CSV lines to a topic as sensor messages, using line numbers as offsets.

    Set ``files`` to a directory of CSV files or a history export to override the history_files table.
    """
    messages = build_backfill_messages(
        history_file_records(spark, data_dir, files), "line_no"
    )
    published_df = open_topic(
        output or new_scratch_path(spark, "messages"), brokers
    ).write(messages)
    return published_df.selectExpr("msg_key", "msg_offset AS line_no", "msg_value")


@job
@tidy
def training_table_from_files(
    spark: SparkSession,
    data_dir: str,
    files: str | None = None,
    output: str | None = None,
    lookahead: int = LOOKAHEAD,
) -> DataFrame:
    """Write a training table from per-machine CSV files, using the legacy counters.

    Set ``files`` to a directory of CSV files or a history export to override the history_files table.
    """
    lines = read_history_lines(spark, files or table_path(data_dir, "history_files"))
    history = Timeline.of(
        materialize(accepted_lines(parse_lines(lines))), ["machine"], ["line_no"]
    )
    return save_table(
        build_training_set(history, counters.legacy_counters, lookahead), output
    )
