"""Skew-aware window operations over each machine's ordered rows.

A window partitioned by machine sends all of a machine's rows through one task. A ``Timeline`` does
that only for keys with a small measured row count, which then cost one shuffle and one sort for
any number of steps. Hot keys are split into blocks by ``BlockedTimeline``, with identical results:

    timeline = Timeline.of(readings, keys=["machineid"], order=["datetime"])
    timeline.scan({"previous_max": scan_exclusive("max", "volt"), "next_volt": scan_next_non_null("volt")}).rows
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch.operators.blocks import BlockedTimeline
from wearwatch.operators.frames import union_all, with_columns
from wearwatch.operators.scans import UNBOUNDED_FRAME, ColumnPlan, Scan
from wearwatch.operators.skew import SkewProfile, Lookup, measure_skew
from wearwatch.session import compute_task_count


@dataclass(frozen=True)
class _UnsplitTimeline:
    """The part of a timeline whose keys each fit in one task, so every step uses plain window functions."""

    table: DataFrame
    keys: tuple[str, ...]
    position: str
    order: tuple[str, ...]

    def numbered(self) -> Self:
        position = {self.position: f"bigint(row_number() OVER ({self._window}))"}
        return self._with(
            position | {"length": f"count(1) OVER ({self._window} {UNBOUNDED_FRAME})"}
        )

    def rows(self) -> DataFrame:
        return self.table

    def rows_in_ranges(self) -> DataFrame:
        return self.table

    def where(self, condition: str) -> Self:
        return replace(self, table=self.table.where(condition)).numbered()

    def with_totals(self, totals: Mapping[str, str]) -> Self:
        return self._with(
            {
                name: f"{agg_expr} OVER ({self._window} {UNBOUNDED_FRAME})"
                for name, agg_expr in totals.items()
            }
        )

    def with_windows_or_lookup(
        self,
        window_exprs: Mapping[str, str],
        build_lookup: Callable[[DataFrame], Lookup],
    ) -> Self:
        """Add window columns. They may re-sort the rows, so later steps order by position to keep ties stable."""
        return replace(self._with(window_exprs), order=(self.position,))

    def scan(self, scans: Mapping[str, Scan]) -> Self:
        return self._with(
            {name: scan.over(self._window) for name, scan in scans.items()}
        )

    def nearby(
        self, lookback: int, build_columns: Callable[[str], Mapping[str, str]]
    ) -> Self:
        return self._with(
            build_columns(f"OVER ({self._window} ROWS {lookback} PRECEDING)")
        )

    def join_once(self, lookup_df: DataFrame, condition: str) -> Self:
        """Sort-merge join to each key's first matching row.

        The rows are already partitioned and sorted, so only ``lookup_df`` is shuffled.
        """
        match_count = (
            f"count_if({condition}) OVER ({self._window} ROWS UNBOUNDED PRECEDING)"
        )
        flagged_df = with_columns(
            self.table, {"_is_first": f"({condition}) AND {match_count} = 1"}
        )
        key_aliases = {key: f"_joined_{key}" for key in self.keys}
        join_condition = " AND ".join(
            ["_is_first", *(f"{key} = {alias}" for key, alias in key_aliases.items())]
        )
        joined_df = flagged_df.join(
            lookup_df.withColumnsRenamed(key_aliases).hint("merge"),
            F.expr(join_condition),
            "left",
        )
        return replace(self, table=joined_df.drop("_is_first", *key_aliases.values()))

    def in_order(
        self, lookback: int, columns: Sequence[str], condition: str
    ) -> DataFrame:
        sorted_df = self.table.sortWithinPartitions(
            *self.keys, *map(F.asc_nulls_last, self.order)
        )
        return sorted_df.selectExpr(*columns, f"{condition} AS _wanted")

    @property
    def _window(self) -> str:
        order = ", ".join(f"{column} NULLS LAST" for column in self.order)
        return f"PARTITION BY {', '.join(self.keys)} ORDER BY {order}"

    def _with(self, columns: Mapping[str, str]) -> Self:
        return replace(self, table=with_columns(self.table, columns))


@dataclass(frozen=True)
class Timeline:
    """Rows numbered from 1 within each key, in the column ``position``. ``length`` is the key's row count."""

    parts: tuple[_UnsplitTimeline | BlockedTimeline, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        position: str = "position",
        heat: SkewProfile | None = None,
    ) -> Self:
        """Number each key's rows by the ``order`` columns, ascending with nulls last. Keys must not be null.

        Hot keys are detected by counting rows, unless a precomputed skew profile is passed as ``heat``.
        """
        heat = heat or measure_skew(df, keys)
        return cls.of_parts(
            heat.ordinary(df), heat.hot(df), heat.hot_rows, keys, order, position
        )

    @classmethod
    def of_parts(
        cls,
        ordinary_df: DataFrame | None,
        hot_df: DataFrame | None,
        hot_row_count: int,
        keys: Sequence[str],
        order: Sequence[str],
        position: str = "position",
    ) -> Self:
        """Like ``of``, for rows that are already split into ordinary and hot keys."""
        parts = []
        if ordinary_df is not None:
            parts.append(
                _UnsplitTimeline(
                    ordinary_df, tuple(keys), position, tuple(order)
                ).numbered()
            )
        if hot_df is not None:
            parts.append(
                BlockedTimeline(
                    hot_df,
                    tuple(keys),
                    position,
                    compute_task_count(hot_df.sparkSession, hot_row_count),
                ).numbered_by(order)
            )
        return cls(tuple(parts))

    @property
    def keys(self) -> tuple[str, ...]:
        return self.parts[0].keys

    @property
    def position(self) -> str:
        return self.parts[0].position

    @property
    def rows(self) -> DataFrame:
        return union_all(part.rows() for part in self.parts)

    @property
    def sorted_rows(self) -> DataFrame:
        """The rows sorted within partitions for writing. A hot key's rows span consecutive partitions."""
        return union_all(
            part.rows_in_ranges() for part in self.parts
        ).sortWithinPartitions(*self.keys, self.position)

    @property
    def hot_rows(self) -> DataFrame | None:
        """The rows of the keys that are split across tasks, or None if there are none."""
        return next(
            (part.rows() for part in self.parts if isinstance(part, BlockedTimeline)),
            None,
        )

    def with_columns(self, columns: Mapping[str, str]) -> Self:
        """Add or replace columns using row-wise expressions. The order columns must not be modified."""
        return self._each(
            lambda part: replace(part, table=with_columns(part.table, columns))
        )

    def trim(self, condition: str) -> Self:
        """Filter rows without renumbering. The condition must select a contiguous range of each key's rows."""
        return self._each(lambda part: replace(part, table=part.table.where(condition)))

    def where(self, condition: str) -> Self:
        """Filter rows by a condition and renumber them."""
        return self._each(lambda part: part.where(condition))

    def split_by(self, column: str) -> Self:
        """Add a key column whose equal values are contiguous; ``where`` then renumbers each new key from 1."""
        return self._each(lambda part: replace(part, keys=(*part.keys, column)))

    def scan(self, scans: Mapping[str, Scan]) -> Self:
        """Add running aggregates built with ``scan_exclusive``, ``scan_inclusive`` and ``scan_next_non_null``.

        Each call costs one shuffle for hot keys, so pass independent scans in a single call.
        """
        return self._each(lambda part: part.scan(scans)) if scans else self

    def derive(self, *plans: ColumnPlan) -> Self:
        """Add the columns of any number of column plans in a single scan."""
        totals, scans, columns = {}, {}, {}
        for plan in plans:
            totals, scans, columns = (
                totals | plan.totals,
                scans | plan.scans,
                columns | plan.columns,
            )
        timeline = self._each(lambda part: part.with_totals(totals)) if totals else self
        return timeline.scan(scans).with_columns(columns)

    def with_windows_or_lookup(
        self,
        window_exprs: Mapping[str, str],
        build_lookup: Callable[[DataFrame], Lookup],
    ) -> Self:
        """Add columns that scans cannot express.

        Ordinary keys use ``window_exprs``, and hot keys use ``build_lookup(rows)``.
        """
        return self._each(
            lambda part: part.with_windows_or_lookup(window_exprs, build_lookup)
        )

    def nearby(
        self, lookback: int, build_columns: Callable[[str], Mapping[str, str]]
    ) -> Self:
        """Add sliding aggregates of input columns over each row and the ``lookback`` preceding rows.

        ``build_columns`` takes the OVER clause and returns the column expressions.
        """
        return self._each(lambda part: part.nearby(lookback, build_columns))

    def join_once(self, lookup_df: DataFrame, condition: str) -> Self:
        """Join a table with one large row per key to each ordinary key's first row matching ``condition``.

        The joined columns are null on all other rows, and on all rows of hot keys.
        """
        return self._each(lambda part: part.join_once(lookup_df, condition))

    def in_order(
        self, lookback: int, columns: Sequence[str], condition: str
    ) -> DataFrame:
        """Select columns for sequential processing, marking the rows that match ``condition`` as ``_wanted``.

        Each marked row directly follows its ``lookback`` preceding rows within a partition.
        Other rows are only context, and only their input columns are meaningful.
        """
        return union_all(
            part.in_order(lookback, columns, condition) for part in self.parts
        )

    def _each(self, transform: Callable) -> Self:
        return replace(self, parts=tuple(map(transform, self.parts)))
