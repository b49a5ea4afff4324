"""Tests for training jobs: exact splits, held-out accuracy and model save/load round trips."""

from math import ceil

import numpy as np
import pandas as pd
import pytest

from tests.support import options, reference_roc_auc, run_sql, sample_dir
from wearwatch.operators.frames import with_columns
from wearwatch.plans.features import stratified_split, training_table
from wearwatch.plans.scoring import batch_score_history

ROW_KEY = ["machineid", "tick"]


@pytest.fixture(scope="module")
def data_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def labels(data_dir) -> pd.DataFrame:
    """Return the training rows with their labels and timestamps, computed by the reference SQL."""
    timestamps = run_sql(data_dir, "history").select([*ROW_KEY, "datetime"]).to_pandas()
    return in_order(
        run_sql(data_dir, "failure_label")
        .to_pandas()
        .query("tick >= 36")
        .merge(timestamps)
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("training")


def in_order(df: pd.DataFrame) -> pd.DataFrame:
    return df.sort_values(ROW_KEY, ignore_index=True)


def assert_same_labels(
    df: pd.DataFrame, labels: pd.DataFrame, label_col: str = "label"
) -> None:
    np.testing.assert_array_equal(
        in_order(df)[[*ROW_KEY, "label"]], labels[[*ROW_KEY, label_col]]
    )


def assert_stratified_split(df: pd.DataFrame, *strata: str) -> None:
    for _, stratum in df.groupby(list(strata)):
        assert (stratum.split == "train").sum() == ceil(4 * len(stratum) / 5)


def error_rate(df: pd.DataFrame) -> float:
    return ((df.prediction > 0.5) != df.label).mean()


def test_stratified_split_is_exact_and_balanced_across_machines(
    spark, data_dir, labels
):
    split_df = stratified_split(spark, data_dir).toPandas()
    assert_same_labels(split_df, labels)
    assert_stratified_split(split_df, "label")
    train_fractions = (
        (split_df.split == "train").groupby(split_df.machineid).agg(["mean", "size"])
    )
    assert train_fractions.query("size >= 500")["mean"].between(0.7, 0.9).all()
