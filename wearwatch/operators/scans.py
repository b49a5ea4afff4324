"""Running aggregates over ordered rows, defined so that they can be computed in one window or block by block."""

from dataclasses import dataclass, field
from typing import NamedTuple

UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


class RunningAggregate(NamedTuple):
    """SQL templates for a running aggregate: over a window, over a whole block, and merged across block boundaries."""

    windowed: str
    per_block: str
    combined: str


_FIRST_NON_NULL_SQL = "min_by({value}, if(({value}) IS NULL, NULL, {position}))"
_LAST_NON_NULL_SQL = "max_by({value}, if(({value}) IS NULL, NULL, {position}))"
RUNNING_AGGREGATES = {
    "max": RunningAggregate(
        "max({value})", "max({value})", "greatest({own}, {carried})"
    ),
    "sum": RunningAggregate(
        "sum({value})", "sum({value})", "coalesce({own} + {carried}, {own}, {carried})"
    ),
    "first": RunningAggregate(
        "first({value}, true)", _FIRST_NON_NULL_SQL, "coalesce({carried}, {own})"
    ),
    "last": RunningAggregate(
        "last({value}, true)", _LAST_NON_NULL_SQL, "coalesce({own}, {carried})"
    ),
    "next": RunningAggregate(
        "lead({value}) IGNORE NULLS", _FIRST_NON_NULL_SQL, "coalesce({own}, {carried})"
    ),
}


class Scan(NamedTuple):
    """A running aggregate over any number of a key's rows. Ignores nulls, and is null if there are no values."""

    fold: str
    value: str
    frame: str

    def over(self, window_spec: str) -> str:
        return f"{RUNNING_AGGREGATES[self.fold].windowed.format(value=self.value)} OVER ({window_spec} {self.frame})"


def scan_exclusive(agg_name: str, value: str) -> Scan:
    """Build a scan for the ``max``, ``sum``, ``first`` or ``last`` of a value over all preceding rows."""
    return Scan(agg_name, value, "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING")


def scan_inclusive(agg_name: str, value: str) -> Scan:
    """Build a scan for the ``max``, ``sum``, ``first`` or ``last`` of a value over the current and all preceding rows."""
    return Scan(agg_name, value, "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW")


def scan_next_non_null(value: str) -> Scan:
    """Build a scan for the first non-null value after the current row."""
    return Scan("next", value, "")


@dataclass
class ColumnPlan:
    """Columns derived in three steps: aggregates over all of a key's rows, then scans, then row-wise expressions."""

    totals: dict[str, str] = field(default_factory=dict)
    scans: dict[str, Scan] = field(default_factory=dict)
    columns: dict[str, str] = field(default_factory=dict)
