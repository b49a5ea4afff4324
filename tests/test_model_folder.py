"""Tests for publishing, loading and removing models."""

from math import exp

import pytest
from pyspark.errors import PySparkException

from tests.support import assert_same_rows, leaves
from wearwatch.models.folder import ModelFolder, load_models
from wearwatch.models.scoring import Scorer
from wearwatch.plans.scoring import (
    batch_score_history,
    model_dump_export,
    model_promotion,
)
from wearwatch.schema import FEATURES

MODEL_DUMP = """booster[0]:
0:[f1<1.5] yes=1,no=2,missing=2,gain=8.5,cover=4
\t1:leaf=-1,cover=3
\t2:leaf=2.5e-1,cover=1
booster[1]
0:leaf=0.5,cover=4
"""


def get_current_leaf_values(folder: ModelFolder) -> dict[str, float]:
    return dict(
        folder.models().selectExpr("machine", "element_at(nodes, -1).leaf").collect()
    )


def test_missing_folder_is_created_with_warning(spark, tmp_path, caplog):
    assert load_models(spark, f"{tmp_path}/models").isEmpty()
    assert (tmp_path / "models").is_dir() and "does not exist" in caplog.text


def test_text_dump_predictions_match_documented_scoring_rule(spark, tmp_path):
    for name in ("Machine 1+.model", "Machine2.model.bak", "Machine2.MODEL"):
        (tmp_path / name).write_text(MODEL_DUMP)
    readings = [("Machine 1+", value) for value in (0.0, 1.5 - 1e-12, 1.5, None)] + [
        ("Machine2", 0.0)
    ]
    readings_df = spark.createDataFrame(readings, "machine string, rotate double")
    features_df = readings_df.selectExpr(
        "*", *(f"0D AS {name}" for name in FEATURES if name != "rotate")
    )
    scored_rows = (
        Scorer(load_models(spark, str(tmp_path)))
        .score(features_df, ["machine"])
        .collect()
    )
    yes_score = 1 / (1 + exp(0.5))
    no_score = 1 / (1 + exp(-0.75))
    assert [row.prediction for row in scored_rows] == pytest.approx(
        [yes_score, no_score, no_score, no_score, None]
    )


def test_unsupported_model_file_format_raises(spark, tmp_path):
    (tmp_path / "Machine1.model").write_text(MODEL_DUMP.replace(",gain=8.5", ""))
    with pytest.raises(PySparkException, match="Machine1.model is not a text dump"):
        load_models(spark, str(tmp_path)).collect()


def load_model_nodes(spark, path: str):
    return load_models(spark, path).selectExpr("machine", "inline_outer(nodes)")


def test_export_round_trips_and_overwrites_previous_export(spark, odd_dir, tmp_path):
    output_dir = tmp_path / "to ship"
    for table_path in (
        f"{odd_dir}/retrained_model_files.parquet",
        f"{odd_dir}/model_files.parquet",
    ):
        files = dict(
            model_dump_export(spark, odd_dir, table_path, str(output_dir)).collect()
        )
        assert {
            path.name: path.read_text() for path in output_dir.glob("current/*.model")
        } == files
        assert_same_rows(
            load_model_nodes(spark, str(output_dir)),
            load_model_nodes(spark, table_path),
        )
    assert "Machine1.model" in files
    assert_same_rows(
        batch_score_history(spark, odd_dir, models=str(output_dir)),
        batch_score_history(spark, odd_dir),
    )


def test_promotion_merges_accepted_candidates_with_deployed_models(
    spark, odd_dir, tmp_path
):
    """In the test data, machine 5 has no failures, and machine 4's only feature row comes after its failure."""
    deployed, candidates, release = (
        ModelFolder(spark, f"{tmp_path}/{name}") for name in ("old", "new", "release")
    )
    deployed.publish(leaves(spark, Machine1=1.0, Machine2=1.0, Machine5=1.0))
    candidates.publish(
        leaves(spark, Machine2=2.0, Machine3=-2.0, Machine4=2.0, Machine5=-2.0)
    )
    promotion_df = model_promotion(
        spark, odd_dir, deployed.path, candidates.path, release.path
    )
    decisions = {row.machine: row for row in promotion_df.collect()}
    assert decisions["Machine2"][4:] == (0, "rejected")
    assert decisions["Machine3"][1:] == (0, 0, None, None, "untested")
    assert decisions["Machine4"][1:] == (1, 1, None, None, "added")
    assert decisions["Machine5"][1:] == (56, 0, 56, 56, "replaced")
    assert get_current_leaf_values(release) == {
        "Machine1": 1.0,
        "Machine2": 1.0,
        "Machine4": 2.0,
        "Machine5": -2.0,
    }


def test_publish_files_supersedes_only_earlier_releases(spark, tmp_path):
    folder = ModelFolder(spark, str(tmp_path))
    folder.publish(leaves(spark, a=1.0, b=1.0))
    folder.publish_files(leaves(spark, b=2.0, c=2.0))
    with pytest.raises(PySparkException):
        folder.publish_files(
            leaves(spark, d=9.0).where("assert_true(machine = 'e') IS NULL")
        )
    folder.publish(leaves(spark, c=3.0))
    assert (
        get_current_leaf_values(folder) == {"b": 2.0, "c": 3.0}
        and folder.release_number() == 3
    )


def test_release_replaces_or_removes_only_specified_models(spark, tmp_path):
    folder = ModelFolder(spark, str(tmp_path))
    (tmp_path / "a.model").write_text(MODEL_DUMP)
    (tmp_path / "d.model").write_text(MODEL_DUMP)
    folder.publish(leaves(spark, a=1.0, b=1.0, c=1.0))
    folder.publish(leaves(spark, b=2.0), replacing=leaves(spark, b=0.0, c=0.0, e=0.0))
    assert get_current_leaf_values(folder) == {"a": 1.0, "b": 2.0, "d": 0.5}


def test_uncommitted_release_is_not_visible(spark, tmp_path):
    folder = ModelFolder(spark, str(tmp_path))
    folder.publish(leaves(spark, a=1.0))
    with pytest.raises(InterruptedError), folder.draft(leaves(spark, a=2.0, b=2.0)):
        raise InterruptedError
    assert get_current_leaf_values(folder) == {"a": 1.0}
    folder.publish(leaves(spark, b=3.0))
    assert get_current_leaf_values(folder) == {"a": 1.0, "b": 3.0}
