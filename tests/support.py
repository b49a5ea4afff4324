"""Test helpers for creating a Spark session, comparing results and overriding size limits."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame, SparkSession

from wearwatch.plans.sql import render_statement
from wearwatch.schema import MODEL_SCHEMA, TABLE_SCHEMAS
from wearwatch.session import (
    BROADCAST_ROWS_KEY,
    FIT_ROWS_KEY,
    GROUP_ROWS_KEY,
    SQL_DEFAULTS,
)


def create_local_session(shared_dir: Path) -> SparkSession:
    """Create a small local session in a daylight saving time zone. Results must not depend on the time zone."""
    spark_conf = {
        "spark.master": "local[8]",
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(shared_dir),
        "spark.sql.warehouse.dir": str(shared_dir / "warehouse"),
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.session.timeZone": "America/New_York",
    }
    return SparkSession.builder.config(map=SQL_DEFAULTS | spark_conf).getOrCreate()


def sample_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_sql(data_dir: str, statement_name: str) -> pa.Table:
    """Run the named SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(render_statement(statement_name)))


@contextmanager
def options(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def override_size_limits(
    spark: SparkSession,
    group_rows: int = 350,
    broadcast_rows: int = 0,
    fit_rows: int = 10**6,
):
    """Temporarily lower the size limits so small inputs exercise the hot-key and non-broadcast code paths."""
    limits = {
        GROUP_ROWS_KEY: group_rows,
        BROADCAST_ROWS_KEY: broadcast_rows,
        FIT_ROWS_KEY: fit_rows,
    }
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 97,
    }
    return options(spark, limits | spark_conf)


def submit_for_each_test(
    request: pytest.FixtureRequest, func: Callable[[str], object]
) -> dict[str, Future]:
    """Run ``func(name)`` concurrently for the ``name`` parameter of each selected test using the calling fixture.

    Jobs on small tables are dominated by Spark's scheduling overhead, so running them concurrently is much faster.
    """
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(func, name) for name in names}


def leaves(spark: SparkSession, **values: float) -> DataFrame:
    """Create a single-leaf model for each machine, using the given leaf values."""
    rows = [
        (machine, [(0, 0, *[None] * 5, value, None, 1.0)])
        for machine, value in values.items()
    ]
    return spark.createDataFrame(rows, MODEL_SCHEMA)


def reference_roc_auc(pdf: pd.DataFrame) -> float:
    """Compute ROC AUC from the label and prediction columns. Return NaN if either class is missing."""
    positives = (pdf.label == 1).sum()
    negatives = (pdf.label == 0).sum()
    if not positives or not negatives:
        return np.nan
    return (
        pdf.prediction.rank()[pdf.label == 1].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[dict]
) -> None:
    """Assert that column names and rows (including duplicates) match, ignoring order and floating-point rounding."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    if isinstance(expected, list):
        expected = (
            pa.Table.from_pylist(expected) if expected else actual.schema.empty_table()
        )
    assert sorted(actual.column_names) == sorted(expected.column_names), (
        actual.column_names,
        expected.column_names,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    expected = pa.table(
        {field.name: expected[field.name].cast(field.type) for field in actual.schema}
    )
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_list(actual_col.type):
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"{name} is null in other rows"
        if pa.types.is_floating(actual_col.type):
            tolerance = 2e-7 if actual_col.type == pa.float32() else 1e-9
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=tolerance,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            np.testing.assert_array_equal(
                actual_col.to_pylist(), expected_col.to_pylist(), err_msg=name
            )
