"""Parquet helpers and readers for the input tables, which are always read with explicit schemas."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wearwatch.schema import TABLE_SCHEMAS
from wearwatch.session import get_batch_bytes


class Fleet(NamedTuple):
    """The five raw tables: telemetry, the machine dimension table and three event tables."""

    telemetry: DataFrame
    machines: DataFrame
    machine_errors: DataFrame
    maint: DataFrame
    failures: DataFrame

    def plus(self, other: "Fleet") -> "Fleet":
        """Union each table with the corresponding table in ``other``."""
        return Fleet(
            *(left_df.unionByName(right_df) for left_df, right_df in zip(self, other))
        )

    def only(self, machine_ids: list[int] | None) -> "Fleet":
        """Filter every table to the given machine IDs; None keeps all rows."""
        if machine_ids is None:
            return self
        return Fleet(*(df.where(df.machineid.isin(machine_ids)) for df in self))


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = ", ".join(
        f"cast(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in fields
    )
    return spark.sql(f"SELECT {columns} LIMIT 0")


def read_parquet(
    spark: SparkSession, schema: StructType | str, paths: list[str]
) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_table(spark, schema)
    )


def write_parquet(
    rows: DataFrame, path: str, *partition_by: str, row_group_bytes: int | None = None
) -> None:
    """Write a new Parquet table, skipping dictionary encoding for high-cardinality measurement and message columns."""
    high_cardinality_cols = (
        name
        for name, dtype in rows.dtypes
        if dtype in ("double", "binary") or name == "msg_value"
    )
    options = {
        f"parquet.enable.dictionary#{name}": "false" for name in high_cardinality_cols
    }
    if row_group_bytes:
        options["parquet.block.size"] = str(row_group_bytes)
    rows.write.options(**options).parquet(path, partitionBy=list(partition_by) or None)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table in size-limited micro-batches. The braces make the path a glob that matches a file or a folder."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", get_batch_bytes(spark)
    )
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def read_fleet(spark: SparkSession, data_dir: str, *table_names: str) -> Fleet:
    """Read the raw tables. If ``table_names`` are given, the other tables are left empty and need not exist."""
    return Fleet(
        *(
            (
                read_table(spark, data_dir, name)
                if not table_names or name in table_names
                else empty_table(spark, TABLE_SCHEMAS[name])
            )
            for name in Fleet._fields
        )
    )
