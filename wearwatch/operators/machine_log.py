"""The machine log: every reading of a registered machine with its error, service and failure flags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch.functions.flags import FLAG_MASKS, pack_flags, unpack_flags
from wearwatch.operators.frames import aggregate, union_all, with_columns
from wearwatch.operators.scans import UNBOUNDED_FRAME
from wearwatch.operators.skew import Lookup, build_key_lookup, measure_skew
from wearwatch.operators.timeline import Timeline
from wearwatch.schema import (
    KIND_COLUMNS,
    KIND_FLAGS,
    LOG_FLAGS,
    READING_COLUMNS,
    SENSORS,
)
from wearwatch.session import group_rows, run_concurrently
from wearwatch.sources.tables import Fleet

MACHINE_TIME_KEYS = ["machineid", "datetime"]
_HISTORY_ORDER = ("datetime", *SENSORS)


def union_events(fleet: Fleet) -> DataFrame:
    """Union the three event tables and add each row's ``flags`` bitmask, which is null for unknown kinds."""

    def select_events(table_name: str) -> DataFrame:
        when_clauses = " ".join(
            f"WHEN '{kind}' THEN {FLAG_MASKS[flag]}"
            for kind, flag in KIND_FLAGS[table_name].items()
        )
        kind_column = KIND_COLUMNS[table_name]
        return getattr(fleet, table_name).selectExpr(
            f"'{table_name}' AS table_name",
            "datetime",
            "machineid",
            f"{kind_column} AS kind",
            f"CASE {kind_column} {when_clauses} END AS flags",
        )

    return union_all(map(select_events, KIND_COLUMNS))


def aggregate_events(fleet: Fleet) -> DataFrame:
    """Aggregate known events to one row per machine and timestamp.

    ``flags`` is the bitmask of the kinds that occur, and ``event_factor`` is the product of their row counts.
    """
    factor_expr = " * ".join(
        f"greatest(count_if(flags = {mask}), 1)" for mask in FLAG_MASKS.values()
    )
    return aggregate(
        union_events(fleet).dropna(),
        MACHINE_TIME_KEYS,
        {"flags": "bit_or(flags)", "event_factor": factor_expr},
    )


def aggregate_event_flags(fleet: Fleet) -> DataFrame:
    """Like ``aggregate_events``, but without ``event_factor``."""
    return aggregate(
        union_events(fleet).dropna(), MACHINE_TIME_KEYS, {"flags": "bit_or(flags)"}
    )


def count_register_rows(machines: DataFrame) -> DataFrame:
    """Count the rows for each machine in the machine register."""
    return aggregate(
        machines.dropna(subset="machineid"), ["machineid"], {"machine_rows": "count(1)"}
    )


class ReadingFlagger:
    """Flags readings using lookups of a fleet's registered machines and events, built once and reused."""

    def __init__(self, fleet: Fleet):
        self.listed, self.events = run_concurrently(
            fleet.machines.sparkSession,
            lambda: build_key_lookup(fleet.machines, "machineid"),
            lambda: Lookup(aggregate_event_flags(fleet), MACHINE_TIME_KEYS),
        )
        self.is_broadcast = self.listed.is_broadcast and self.events.is_broadcast

    def flag(self, readings: DataFrame) -> DataFrame:
        """Return the readings of registered machines with packed ``flags``. Duplicate events cause no fan-out."""
        flagged_df = self.events.join(self.listed.join(readings, "left_semi"), "left")
        return with_columns(flagged_df, {"flags": "coalesce(flags, 0)"})

    def flag_for_history(self, readings: DataFrame) -> DataFrame:
        """Like ``flag``, for machines that each fit in one task and whose readings will be sorted next.

        Each non-broadcast join would shuffle the readings. The events and the register are instead
        unioned with them, sharing the single shuffle and sort that the history needs anyway.
        """
        if self.is_broadcast:
            return self.flag(readings)
        candidate_df = (
            self.listed.join(readings, "left_semi")
            if self.listed.is_broadcast
            else readings
        )
        register_df = with_columns(self.listed.table, {"is_listed": "true"})
        combined_df = union_all(
            [
                with_columns(candidate_df, {"is_reading": "true"}),
                self.events.table,
                register_df,
            ]
        )
        sort_columns = map(F.asc_nulls_last, _HISTORY_ORDER)
        sorted_df = combined_df.repartition("machineid").sortWithinPartitions(
            "machineid", *sort_columns
        )
        window_spec = "PARTITION BY machineid ORDER BY datetime NULLS LAST"
        window_exprs = {
            "flags": f"coalesce(max(flags) OVER ({window_spec} RANGE CURRENT ROW), 0)",
            "is_listed": f"max(is_listed) OVER ({window_spec} {UNBOUNDED_FRAME})",
        }
        return (
            with_columns(sorted_df, window_exprs)
            .where("is_reading AND is_listed")
            .drop("is_reading", "is_listed")
        )


def to_log(flagged_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert flagged readings to the log schema, with one 0/1 column per flag."""
    return flagged_df.selectExpr(
        *READING_COLUMNS, *unpack_flags(LOG_FLAGS), *extra_columns
    )


def from_log(log: DataFrame) -> DataFrame:
    """Pack the log's flag columns into ``flags``; the inverse of ``to_log``."""
    return with_columns(
        log, {"flags": pack_flags({flag: f"{flag} = 1" for flag in LOG_FLAGS})}
    ).drop(*LOG_FLAGS)


def flag_readings(fleet: Fleet) -> DataFrame:
    return ReadingFlagger(fleet).flag(fleet.telemetry)


def build_fanout_log(fleet: Fleet) -> DataFrame:
    """Build the log as if by one join per event kind, where duplicate events and register rows fan out readings.

    The fan-out is computed from row counts, so only two joins are needed instead of thirteen.
    """
    (register_lookup, max_machine_rows), (event_lookup, max_event_factor) = (
        run_concurrently(
            fleet.machines.sparkSession,
            lambda: _build_lookup_with_max(
                count_register_rows(fleet.machines), ["machineid"], "machine_rows"
            ),
            lambda: _build_lookup_with_max(
                aggregate_events(fleet), MACHINE_TIME_KEYS, "event_factor"
            ),
        )
    )
    fanout_df = with_columns(
        event_lookup.join(register_lookup.join(fleet.telemetry, "inner"), "left"),
        {
            "flags": "coalesce(flags, 0)",
            "copies": "machine_rows * coalesce(event_factor, 1)",
        },
    )
    max_group_rows = group_rows(fleet.machines.sparkSession)
    if max_machine_rows * max_event_factor > max_group_rows:
        # One reading's fan-out could overload a task, so spread its copies across tasks in batches.
        batched_df = with_columns(
            fanout_df, {"made": f"explode(sequence(0L, copies - 1, {max_group_rows}L))"}
        )
        fanout_df = with_columns(
            batched_df.repartition(*MACHINE_TIME_KEYS, "made"),
            {"copies": f"least(copies - made, {max_group_rows})"},
        )
    return to_log(with_columns(fanout_df, {"copy": "explode(sequence(1L, copies))"}))


def _build_lookup_with_max(
    df: DataFrame, keys: list[str], column: str
) -> tuple[Lookup, int]:
    lookup = Lookup(df, keys)
    return lookup, lookup.table.selectExpr(f"coalesce(max({column}), 1)").first()[0]


def build_machine_history(
    fleet: Fleet, machine_filter: Lookup | None = None
) -> Timeline:
    """Return each registered machine's timestamped readings with their ``flags``, numbered by ``tick``.

    Timestamp ties are broken by sensor values, so ticks do not depend on the order in which rows are
    stored. ``machine_filter`` restricts the history to its machines and adds its columns.
    """
    readings = fleet.telemetry.where("machineid IS NOT NULL AND datetime IS NOT NULL")
    readings = (
        readings if machine_filter is None else machine_filter.join(readings, "inner")
    )
    flagger, skew = run_concurrently(
        readings.sparkSession,
        lambda: ReadingFlagger(fleet),
        lambda: measure_skew(readings, ["machineid"]),
    )
    ordinary_df = skew.ordinary(readings)
    hot_df = skew.hot(readings)
    if ordinary_df is not None:
        ordinary_df = flagger.flag_for_history(ordinary_df)
    if hot_df is not None:
        hot_df = (
            flagger
            if flagger.is_broadcast
            else ReadingFlagger(Fleet(*map(skew.hot, fleet)))
        ).flag(hot_df)
    return Timeline.of_parts(
        ordinary_df, hot_df, skew.hot_rows, ["machineid"], _HISTORY_ORDER, "tick"
    )
