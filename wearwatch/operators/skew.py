"""Hot key detection, and joins that stay balanced under data skew."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.operators.frames import aggregate, with_columns
from wearwatch.session import get_max_broadcast_rows, group_rows
from wearwatch.sources.scratch import materialize_with_count

# Hot keys are tracked individually below this limit. Once it is reached, every key is treated as hot.
NAMED_HOT_KEYS = 1024
_SALTS_PER_GROUP = 16


class SkewProfile(NamedTuple):
    """The number of rows with hot keys and a predicate for them. A nonzero count with no predicate means all rows."""

    hot_rows: int
    is_hot: Column | None = None

    def ordinary(self, rows: DataFrame) -> DataFrame | None:
        """Return the rows whose keys are known to fit in one task, or None if every key is treated as hot."""
        if not self.hot_rows:
            return rows
        return None if self.is_hot is None else rows.where(~self.is_hot)

    def hot(self, rows: DataFrame) -> DataFrame | None:
        """Return the rows whose keys are treated as hot, or None if no key is hot."""
        if not self.hot_rows:
            return None
        return rows if self.is_hot is None else rows.where(self.is_hot)


def measure_skew(rows: DataFrame, keys: Sequence[str], weight: int = 1) -> SkewProfile:
    """Detect hot keys by counting the rows of each non-null key, scaled by ``weight``.

    If there are too many hot keys to track individually, all keys are treated as hot.
    """
    hot_counts = (
        rows.groupBy(*keys)
        .count()
        .where(f"count * {weight} > {group_rows(rows.sparkSession)}")
    )
    hot_keys = hot_counts.orderBy(F.desc("count")).limit(NAMED_HOT_KEYS).collect()
    if not hot_keys:
        return SkewProfile(0)
    if len(hot_keys) == NAMED_HOT_KEYS:
        return SkewProfile(rows.count())
    return SkewProfile(
        sum(row[-1] for row in hot_keys),
        F.col(keys[0]).isin(sorted({row[0] for row in hot_keys})),
    )


def salt_hot_keys(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    count_source: DataFrame | None = None,
    weight: str = "1",
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides of a join.

    A hot key's rows are salted by a hash of their content and input partition ID, which also spreads out
    identical rows. The key's lookup rows are replicated for each salt value. Keys are counted in
    ``count_source`` if given, which may be any cheaper table with at least as many rows per key.

    ``weight`` is the size of a lookup row relative to an input row. Beyond one replica per core, a key's
    replicas are capped at the total size of its rows, so that they do not grow with the product of both sides.
    """
    max_group_rows = group_rows(rows.sparkSession)
    hot_counts = (
        (rows if count_source is None else count_source)
        .groupBy(key)
        .count()
        .where(f"count > {max_group_rows}")
    )
    weighted_df = hot_counts.join(
        aggregate(lookup_df, [key], {"_weight": f"sum({weight})"}), key, "left"
    )
    max_salts_expr = f"greatest(count div greatest(_weight, 1), {rows.sparkSession.sparkContext.defaultParallelism})"
    num_salts_expr = (
        f"least(ceil({_SALTS_PER_GROUP} * count / {max_group_rows}), {max_salts_expr})"
    )
    salt_counts = Lookup(
        weighted_df.selectExpr(key, f"{num_salts_expr} AS _salts"), [key]
    )
    if not salt_counts.size:
        return with_columns(rows, {"_salt": "0"}), with_columns(
            lookup_df, {"_salt": "0"}
        )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            salt_counts.join(df, "left")
            .fillna({"_salts": 1})
            .selectExpr(*df.columns, f"{salt_expr} AS _salt")
        )

    hash_expr = "pmod(xxhash64(spark_partition_id(), *), _salts)"
    replicate_expr = "explode(sequence(0L, _salts - 1))"
    return add_salt(rows, hash_expr), add_salt(lookup_df, replicate_expr)


class Lookup:
    """A narrow table with one row per key, ready to be joined to large, skewed tables.

    It is materialized and counted, and broadcast if it is within the broadcast limit. Otherwise both sides
    are shuffled, and adaptive query execution splits the skewed partitions.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.table, self.size = materialize_with_count(table)
        self.is_broadcast = self.size <= get_max_broadcast_rows(table.sparkSession)

    def join(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(
            F.broadcast(self.table) if self.is_broadcast else self.table, self.keys, how
        )


def build_key_lookup(rows: DataFrame, key: str) -> Lookup:
    """Build a lookup of a column's distinct non-null values, for semi and anti joins."""
    return Lookup(rows.select(key).where(f"{key} IS NOT NULL").distinct(), [key])
