"""Helpers for reading a corpus, building row keys and materializing intermediate results."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.sources.scratch import new_scratch_path
from wearwatch.sources.tables import table_path

DOC_ID = "cast(doc_id AS bigint)"
TEXT = "coalesce(make_valid_utf8(cast(text AS string)), '')"

# Ids may be null or duplicated, so results are joined back to input rows on a composite key of id and text.
ROW_KEY = ["key_hash", "key_id"]
ROW_KEY_SQL = [
    f"xxhash64({DOC_ID}, {TEXT}) AS key_hash",
    f"coalesce({DOC_ID}, 0) AS key_id",
]

# Hashes and texts repeat too rarely for dictionary encoding. Small row groups limit writer and reader memory.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PARQUET_BATCH_ROWS_CONF = "spark.sql.parquet.columnarReaderBatchSize"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def select_texts(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and any additional SQL expressions."""
    return docs.selectExpr(f"{DOC_ID} AS doc_id", f"{TEXT} AS text", *extra_exprs)


def pack_keyed_rows(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the row key and nest all input columns in a ``row`` struct to avoid column name collisions."""
    return docs.selectExpr(*ROW_KEY_SQL, "struct(*) AS row", *extra_exprs)


def unpack_with_text(packed_df: DataFrame, new_text: Column) -> DataFrame:
    """Unpack ``row`` and replace its text, preserving nulls. Update ``n_chars``, if present, where the text changed."""
    updated_df = packed_df.select(
        "row", F.when(F.col("row.text").isNotNull(), new_text).alias("text")
    )
    row = F.col("row").withField("text", F.col("text"))
    row_schema = packed_df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = F.length("text").try_cast(row_schema["n_chars"].dataType)
        is_changed = F.col("text") != F.col("row.text")
        row = row.withField(
            "n_chars", F.when(is_changed, length).otherwise(F.col("row.n_chars"))
        )
    return updated_df.select(row.alias("row")).select("row.*")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle cleanup, so Spark deletes each write's shuffle files as soon as it completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def session_options(
    spark: SparkSession, values: dict[str, int | bool]
) -> Iterator[None]:
    """Temporarily set Spark SQL options, restoring the previous values on exit."""
    previous_values = {option: spark.conf.get(option, None) for option in values}
    for option, value in values.items():
        spark.conf.set(option, value)
    try:
        yield
    finally:
        for option, value in previous_values.items():
            if value is None:
                spark.conf.unset(option)
            else:
                spark.conf.set(option, value)


def limit_batch_sizes(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Parquet reader and Arrow batches to a few MB for jobs that run within the context.

    Spark's defaults assume short rows. With texts, a batch reaches tens of MB and each task keeps several copies
    off-heap, where memory cannot spill and allocators retain their peak allocation.
    """
    batch_rows = min(int(spark.conf.get(_PARQUET_BATCH_ROWS_CONF)), 256)
    return session_options(
        spark,
        {_ARROW_BATCH_BYTES_CONF: 2 * 2**20, _PARQUET_BATCH_ROWS_CONF: batch_rows},
    )


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet on shared storage, where it survives executor loss, and read it back."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "corpus")
    with freeing_shuffles(spark):
        df.write.options(**PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
