"""Small DataFrame helpers shared by all operators."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from wearwatch.session import estimate_source_bytes

# Files this large hold enough row groups to keep a core busy without a shuffle.
_BYTES_PER_CORE = 64 * 2**20

# Maps each map_batches result to the source DataFrame and function that produce it.
_map_lineage: WeakKeyDictionary[DataFrame, tuple[DataFrame, Callable]] = (
    WeakKeyDictionary()
)


def with_columns(rows: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Add or replace columns like ``withColumns``, using SQL expression strings."""
    aliased_exprs = {name: f"{expr} AS {name}" for name, expr in exprs.items()}
    if aliased_exprs.keys().isdisjoint(rows.columns):
        return rows.selectExpr("*", *aliased_exprs.values())
    return rows.selectExpr(
        *({name: name for name in rows.columns} | aliased_exprs).values()
    )


def build_output_schema(rows: DataFrame, keep_cols: Sequence[str], **added: str) -> str:
    """Build a DDL schema string for ``keep_cols``, followed by new columns of the given types."""
    dtypes = dict(rows.dtypes) | added
    return ", ".join(f"{name} {dtypes[name]}" for name in (*keep_cols, *added))


def aggregate(
    rows: DataFrame, keys: Sequence[str], agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Apply ``groupBy(...).agg(...)`` using SQL expression strings."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items())
    )


def union_all(dfs: Iterable[DataFrame | None]) -> DataFrame:
    """Union DataFrames by column name, skipping None and filling missing columns with null."""
    present_dfs = (df for df in dfs if df is not None)
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        present_dfs,
    )


def explode_variants(
    rows: DataFrame, keep_cols: Sequence[str], variants: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Explode each row into one row per variant. Each variant maps the new column names to SQL expressions."""
    structs = (
        ", ".join(f"'{name}', {expr}" for name, expr in variant.items())
        for variant in variants
    )
    return rows.selectExpr(
        *keep_cols, f"inline(array({', '.join(f'named_struct({s})' for s in structs)}))"
    )


def with_columns_evaluated_once(rows: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Add expensive columns without re-evaluating them in downstream filters.

    Catalyst inlines a projected expression into every filter it pushes down. A single-row
    generator prevents that, so each value is parsed only once.
    """
    return explode_variants(rows, ["*"], [exprs])


def map_batches(
    rows: DataFrame, columns: Sequence[str], func: Callable, schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that reads the given columns by name.

    Spark runs each ``mapInArrow`` step in its own Python worker, so directly chained calls are
    fused into one step to serialize the rows to Python only once.
    """
    source_df, upstream_func = _map_lineage.get(rows) or (
        rows.selectExpr(*columns),
        iter,
    )

    def apply_fused(batches):
        return func(upstream_func(batches))

    mapped_df = source_df.mapInArrow(apply_fused, schema)
    _map_lineage[mapped_df] = source_df, apply_fused
    return mapped_df


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: str, limit: int, rank: str = "_rank"
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row numbers in the ``rank`` column.

    Spark applies the limit in every task before the shuffle, so a large group is never shuffled in full.
    """
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return with_columns(rows, {rank: row_number_expr}).where(f"{rank} <= {limit}")


def group_round_robin(rows: DataFrame, num_tasks: int, *keys: str) -> GroupedData:
    """Group rows, assigning groups to tasks round-robin by ``turn``. Hash partitioning balances a few large groups poorly."""
    return (
        with_columns(rows, {"task": f"int(turn % {num_tasks})"})
        .repartitionById(num_tasks, "task")
        .groupBy("task", *keys)
    )


def repartition_small_input(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores if the input files are too small to split. Use before expensive parsing."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores, *keys)
        if estimate_source_bytes(rows) < num_cores * _BYTES_PER_CORE
        else rows
    )
