"""Hash partitioning of rows into bounded-size groups, for algorithms that process one group at a time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch.llm.corpus import stored
from wearwatch.operators.skew import Lookup


def assign_hash_groups(
    df: DataFrame, keys: Sequence[str], rows_per_group: int, seed: int = 0
) -> DataFrame:
    """Add a zero-based ``group`` id, targeting ``rows_per_group`` rows per group, and a unique row id ``serial``.

    Groups are assigned by hashing the keys, so the assignment is independent of input partitioning. The exception is a
    group that duplicate keys skew beyond twice the target size: its rows are rehashed by their materialized ``serial``.
    """
    numbered_df = stored(df.withColumn("serial", F.monotonically_increasing_id()))
    num_groups = max(-(-numbered_df.count() // rows_per_group), 1)
    assigned_df = numbered_df.withColumn(
        "group", F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(num_groups))
    )
    group_sizes = assigned_df.groupBy("group").agg(F.count("*").alias("crowd"))
    skewed_groups = Lookup(
        group_sizes.where(f"crowd > {2 * rows_per_group}"), ["group"]
    )
    rebalanced_group = F.expr(
        f"if(crowd IS NULL, group, pmod(xxhash64(serial), {num_groups}))"
    )
    return skewed_groups.join(assigned_df, "left").select(
        *numbered_df.columns, rebalanced_group.alias("group")
    )
