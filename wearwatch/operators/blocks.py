"""Timeline operations for hot keys, whose rows are distributed across many tasks.

Rows are numbered by a distributed sort and split into blocks of consecutive positions. Window functions
then run within each block. Running aggregates cross block boundaries using one summary row per block, and
sliding frames use copies of the few rows preceding the block.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch.operators.frames import aggregate, with_columns
from wearwatch.operators.scans import (
    RUNNING_AGGREGATES,
    Scan,
    scan_next_non_null,
    scan_exclusive,
)
from wearwatch.operators.skew import Lookup
from wearwatch.schema import WARM_UP_ROWS
from wearwatch.session import group_rows
from wearwatch.sources.scratch import materialize

# Overlap of the blocks a scan returns, so that rolling statistics can follow without another shuffle.
_SCAN_OVERLAP = WARM_UP_ROWS - 1
# Number of blocks for a key just above the hot-key threshold.
_BLOCKS_PER_GROUP = 50


def block_size_expr(df: DataFrame) -> str:
    """Return SQL for the block size of a key with ``length`` rows. The square root keeps block size and count small."""
    return f"greatest(ceil(sqrt(length)), {group_rows(df.sparkSession) // _BLOCKS_PER_GROUP})"


@dataclass(frozen=True)
class BlockedTimeline:
    """Numbered rows of hot keys, processed in blocks. See ``Timeline`` for method documentation.

    When ``overlap`` is None, the table is read directly from storage and is cheap to re-read.
    Otherwise it has been shuffled by ``_block``, and each block starts with copies of ``overlap`` preceding rows.
    """

    table: DataFrame
    keys: tuple[str, ...]
    position: str
    tasks: int
    overlap: int | None = None

    def numbered_by(self, order_by: Sequence[str]) -> Self:
        """Range-partition, sort and number the rows. The source partition ID breaks ties to spread identical rows."""
        sort_cols = [F.asc_nulls_last(column) for column in (*self.keys, *order_by)]
        tagged_df = with_columns(self.table, {"_origin": "spark_partition_id()"})
        sorted_df = tagged_df.repartitionByRange(
            self.tasks, *sort_cols, "_origin"
        ).sortWithinPartitions(*sort_cols)
        id_exprs = {
            "_piece": "spark_partition_id()",
            "_serial": "monotonically_increasing_id()",
        }
        return self._join_pieces(with_columns(sorted_df.drop("_origin"), id_exprs))

    def rows(self) -> DataFrame:
        return self._own_rows().drop("_block_rows")

    def rows_in_ranges(self) -> DataFrame:
        return self.rows().repartitionByRange(self.tasks, *self.keys, self.position)

    def where(self, condition: str) -> Self:
        filtered_df = self._overlapping(0).table.where(
            f"({condition}) AND {self._is_own}"
        )
        numbered_df = with_columns(
            filtered_df, {"_serial": f"row_number() OVER ({self._window})"}
        )
        return self._join_pieces(
            numbered_df.drop("length").withColumnRenamed("_block", "_piece")
        )

    def with_totals(self, totals: Mapping[str, str]) -> Self:
        return self.with_windows_or_lookup(
            {}, lambda df: Lookup(aggregate(df, self.keys, totals), self.keys)
        )

    def with_windows_or_lookup(
        self,
        window_exprs: Mapping[str, str],
        build_lookup: Callable[[DataFrame], Lookup],
    ) -> Self:
        """Left-join the lookup. A non-broadcast join discards the block partitioning."""
        lookup = build_lookup(self.rows())
        if lookup.is_broadcast:
            return replace(self, table=lookup.join(self.table, "left"))
        return replace(self, table=lookup.join(self._own_rows(), "left"), overlap=None)

    def scan(self, scans: Mapping[str, Scan]) -> Self:
        """Scan within each block, scan across the block summaries, and combine the results."""
        summary_exprs = {}
        carry_exprs = {}
        local_exprs = {}
        combined_exprs = {}
        for name, scan in scans.items():
            running_agg = RUNNING_AGGREGATES[scan.fold]
            carry_col = f"_carried_{name}"
            cross_block_scan = (
                scan_next_non_null(carry_col)
                if scan.fold == "next"
                else scan_exclusive(scan.fold, carry_col)
            )
            summary_exprs[carry_col] = running_agg.per_block.format(
                value=scan.value, position=self.position
            )
            carry_exprs[carry_col] = cross_block_scan.over(
                f"{self._by_key} ORDER BY _block"
            )
            local_exprs[name] = scan._replace(
                value=f"if({self._is_own}, {scan.value}, NULL)"
            ).over(self._window)
            combined_exprs[name] = running_agg.combined.format(
                own=name, carried=carry_col
            )

        materialized = (
            self
            if self.overlap is None
            else replace(self, table=materialize(self._own_rows()), overlap=None)
        )
        block_keys = [*self.keys, "_block"]
        summary_df = aggregate(
            with_columns(materialized.table, {"_block": self._own_block}),
            block_keys,
            summary_exprs,
        )
        blocks = materialized._overlapping(_SCAN_OVERLAP)
        joined_df = with_columns(blocks.table, local_exprs).join(
            with_columns(summary_df, carry_exprs), block_keys, "left"
        )
        return replace(
            blocks, table=with_columns(joined_df, combined_exprs).drop(*carry_exprs)
        )

    def nearby(
        self, lookback: int, build_exprs: Callable[[str], Mapping[str, str]]
    ) -> Self:
        blocks = self._overlapping(lookback)
        over_clause = f"OVER ({self._window} ROWS {lookback} PRECEDING)"
        return replace(
            blocks, table=with_columns(blocks.table, build_exprs(over_clause))
        )

    def join_once(self, values_df: DataFrame, condition: str) -> Self:
        null_exprs = {
            name: f"cast(NULL AS {dtype})"
            for name, dtype in values_df.dtypes
            if name not in self.keys
        }
        return replace(self, table=with_columns(self.table, null_exprs))

    def in_order(
        self, lookback: int, columns: Sequence[str], condition: str
    ) -> DataFrame:
        sorted_df = self._overlapping(lookback).table.sortWithinPartitions(
            *self.keys, "_block", self.position
        )
        return sorted_df.selectExpr(
            *columns, f"({condition}) AND {self._is_own} AS _wanted"
        )

    @property
    def _by_key(self) -> str:
        return f"PARTITION BY {', '.join(self.keys)}"

    @property
    def _window(self) -> str:
        return f"{self._by_key}, _block ORDER BY {self.position}"

    @property
    def _own_block(self) -> str:
        return f"({self.position} div _block_rows)"

    @property
    def _is_own(self) -> str:
        return f"_block = {self._own_block}"

    def _own_rows(self) -> DataFrame:
        return (
            self.table
            if self.overlap is None
            else self.table.where(self._is_own).drop("_block")
        )

    def _overlapping(self, overlap: int) -> Self:
        """Return blocks that overlap by at least ``overlap`` rows, shuffling only if needed."""
        if self.overlap is not None and self.overlap >= overlap:
            return self
        block_ids_expr = f"explode(sequence({self._own_block}, ({self.position} + {overlap}) div _block_rows))"
        replicated_df = with_columns(self._own_rows(), {"_block": block_ids_expr})
        return replace(
            self,
            table=replicated_df.repartition(self.tasks, *self.keys, "_block"),
            overlap=overlap,
        )

    def _join_pieces(self, df: DataFrame) -> Self:
        """Convert each ``_piece``'s consecutive ``_serial`` values to positions, offset by preceding pieces' row counts.

        Range boundaries vary between runs, so the rows are materialized first to keep them stable.
        """
        materialized_df = materialize(df)
        piece_stats_df = aggregate(
            materialized_df,
            [*self.keys, "_piece"],
            {"_rows": "count(1)", "_last": "max(_serial)"},
        )
        offsets_df = piece_stats_df.selectExpr(
            *self.keys,
            "_piece",
            f"sum(_rows) OVER ({self._by_key} ORDER BY _piece) - _last AS _shift",
            f"sum(_rows) OVER ({self._by_key}) AS length",
        )
        joined_df = Lookup(offsets_df, [*self.keys, "_piece"]).join(
            materialized_df, "inner"
        )
        numbered_df = with_columns(
            joined_df,
            {
                self.position: "_serial + _shift",
                "_block_rows": block_size_expr(materialized_df),
            },
        )
        return replace(
            self, table=numbered_df.drop("_piece", "_serial", "_shift"), overlap=None
        )
