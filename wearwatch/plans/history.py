"""Build, export, audit and explore the machine log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wearwatch.functions.times import instant_text
from wearwatch.operators import exploration, quality
from wearwatch.operators.machine_log import (
    to_log,
    flag_readings,
    build_machine_history,
    build_fanout_log,
)
from wearwatch.operators.messages import build_backfill_messages, history_to_records
from wearwatch.session import job, run_concurrently
from wearwatch.sources.csv_files import (
    TIME_FORMAT,
    read_history_export,
    read_raw_csv,
    tables_with_line_breaks,
    write_history_export,
    write_raw_csv,
)
from wearwatch.sources.scratch import new_scratch_path
from wearwatch.sources.tables import Fleet, read_fleet, read_table
from wearwatch.sources.topics import open_topic
from wearwatch.sources.versions import load_table, save_if_changed, save_table


@job
def load_warehouse(
    spark: SparkSession,
    csv_dir: str,
    warehouse: str,
    time_format: str = TIME_FORMAT,
    multi_line: list[str] | None = None,
) -> DataFrame:
    """Load the five raw CSV sources into warehouse tables, and build the machine log if it does not exist.

    ``csv_dir`` must contain a ``<table>.csv`` with a header for each source. A malformed line fails the load.
    ``multi_line`` lists the tables whose quoted fields may contain line breaks. Unchanged sources are not
    rewritten. Duplicate events and machine registry rows cause join fan-out, duplicating readings in the log.
    """
    sources = read_raw_csv(spark, csv_dir, time_format, multi_line or ())._asdict()
    load_tasks = (
        partial(save_if_changed, df, f"{warehouse}/{name}")
        for name, df in sources.items()
    )
    fleet = Fleet(*run_concurrently(spark, *load_tasks))
    existing_log = load_table(spark, f"{warehouse}/machine_log")
    return (
        save_table(build_fanout_log(fleet), f"{warehouse}/machine_log")
        if existing_log is None
        else existing_log
    )


@job
def machine_log_build(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Stage the raw tables as CSV, load them into a warehouse, and return its machine log.

    The log contains the readings of registered machines with twelve 0/1 flags. Each reading appears once per
    combination of matching machine registry and event rows.
    """
    fleet = read_fleet(spark, data_dir)
    csv_dir = new_scratch_path(spark, "csv")
    multi_line_tables, _ = run_concurrently(
        spark,
        partial(tables_with_line_breaks, fleet),
        partial(write_raw_csv, fleet, csv_dir),
    )
    return load_warehouse(
        spark,
        csv_dir,
        warehouse or new_scratch_path(spark, "warehouse"),
        multi_line=multi_line_tables,
    )


@job
def machine_log_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add event flags to each reading of a registered machine, without fan-out from duplicate events.

    A flag is 1 if an event of that exact type matches the reading on machine and timestamp. Sensor values are
    unchanged, and duplicate readings are preserved.
    """
    return to_log(flag_readings(read_fleet(spark, data_dir)))


@job
def machine_history_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    machines: list[int] | None = None,
) -> DataFrame:
    """Export each machine's readings with ticks and event flags as CSV for training, and read the export back.

    ``tick`` is the 1-based row number of a machine's timestamped readings. Overwrites any existing export in
    ``output``, and ``machines`` filters by machine ID. Any job that accepts ``files`` can read the export.
    """
    output = output or new_scratch_path(spark, "export")
    write_history_export(
        build_machine_history(read_fleet(spark, data_dir).only(machines)), output
    )
    return read_history_export(spark, output)


@job
def history_backfill_messages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    brokers: str | None = None,
) -> DataFrame:
    """Publish historical readings as keyed messages in tick order to warm up the streaming job.

    Readings with a missing or non-finite sensor value are skipped, leaving gaps in the tick sequence.
    ``output`` is a Kafka topic if ``brokers`` is set, otherwise a directory.
    """
    fleet = read_fleet(
        spark, data_dir, "telemetry", "machines", "machine_errors", "maint"
    )
    messages = build_backfill_messages(
        history_to_records(build_machine_history(fleet).sorted_rows), "tick"
    )
    published_df = open_topic(
        output or new_scratch_path(spark, "backfill"), brokers
    ).write(messages)
    instant_expr = f"{instant_text('received_at')} AS instant_text"
    return published_df.selectExpr(
        "msg_key", "msg_offset AS tick", instant_expr, "msg_value"
    )


@job
def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys, duplicates, unregistered machines and invalid values in each raw table.

    Returns one row per table, for review before building the log. A source row may count towards several metrics.
    """
    return quality.profile_source_quality(read_fleet(spark, data_dir))


@job
def unmatched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the error, maintenance and failure events excluded from the machine log, with a reason for each.

    The first matching reason is reported, in this order: 'null_field', 'unknown_kind', 'unlisted_machine',
    'no_reading'.
    """
    return quality.find_unflagged_events(read_fleet(spark, data_dir))


@job
def log_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (machine, timestamp) keys in the warehouse's machine log and the source of the fan-out.

    A key's row count in the log is the product of its reading count, its machine registry row count and its
    number of copies of each event type.
    """
    return quality.find_log_fanout(read_fleet(spark, data_dir))


@job
def telemetry_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find telemetry gaps longer than an hour, which make row-based features span more time than intended.

    Returns one row per gap between a machine's consecutive reading timestamps, including unregistered machines.
    """
    return quality.find_reading_gaps(read_table(spark, data_dir, "telemetry"))


@job
def daily_machine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the machine log into daily sensor statistics and counts of flagged readings.

    Returns one row per machine and date. Only finite sensor values are included, and a reading with multiple
    errors is counted once.
    """
    return exploration.compute_daily_summary(flag_readings(read_fleet(spark, data_dir)))


@job
def failure_rates_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failures per active day by make and age, to identify which machines need a model.

    Ages are grouped into five-year buckets, with -1 for unknown or implausible ages. An active day is a date
    on which the machine has at least one reading.
    """
    return exploration.compute_failure_rates(
        read_fleet(spark, data_dir, "telemetry", "machines", "failures")
    )


@job
def errors_before_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each error type is followed by each component's failure within 84 hours.

    Returns sixteen rows, one per (error type, component) pair, each with the mean time from an error to the
    first matching failure.
    """
    return exploration.summarize_failures_after_errors(
        read_fleet(spark, data_dir, "machine_errors", "failures")
    )


@job
def sensor_profile_before_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the four sensors over the 84 readings leading up to each component's failures.

    Returns one row per component and number of ticks to failure. Each reading is attributed to the nearest
    upcoming failure of each component.
    """
    fleet = read_fleet(spark, data_dir, "telemetry", "machines", "failures")
    return exploration.compute_pre_failure_means(build_machine_history(fleet))


@job
def component_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute component lifetimes from each maintenance event to the next failure or maintenance event.

    Returns one row per maintenance event. The outcome is 'failure', 'service', or 'open' if neither has
    occurred yet.
    """
    return exploration.compute_service_lifetimes(
        read_fleet(spark, data_dir, "maint", "failures")
    )


@job
def sensor_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each machine's normal operating range per sensor.

    The 1st, 25th, 50th, 75th and 99th percentiles of the finite values are approximated with a quantile
    sketch. The count of finite values is exact.
    """
    return exploration.estimate_operating_ranges(
        read_table(spark, data_dir, "telemetry")
    )


@job
def active_machines_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of active machines for each day and the seven days ending on that day.

    Includes unregistered machines. The estimates are exact for fleets of up to about 16,000 machines.
    """
    return exploration.estimate_active_machines(
        read_table(spark, data_dir, "telemetry")
    )
