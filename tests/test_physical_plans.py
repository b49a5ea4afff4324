"""Tests that physical plans keep the properties they need to scale."""

import io
import re
from contextlib import redirect_stdout
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from tests.support import override_size_limits, assert_same_rows, leaves, options
from wearwatch.models.scoring import Scorer, score_variants, prepare_scoring_inputs
from wearwatch.operators.evaluation import compare_predictions
from wearwatch.operators.features import (
    build_feature_vectors,
    build_training_set,
    with_counters_and_labels,
)
from wearwatch.operators.machine_log import build_machine_history
from wearwatch.plans.features import training_table
from wearwatch.plans.history import machine_log_flags, telemetry_gaps
from wearwatch.plans.messages import last_records_per_machine, message_decode
from wearwatch.plans.scoring import confusion_matrix
from wearwatch.session import SQL_DEFAULTS, start_session
from wearwatch.sources.scratch import materialize, new_scratch_path
from wearwatch.sources.tables import read_fleet


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output, options(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": 999}
    ):
        df.explain()
    return output.getvalue()


def test_features_and_labels_share_one_shuffle_and_sort(spark, odd_dir):
    plan = get_physical_plan(
        build_training_set(build_machine_history(read_fleet(spark, odd_dir)))
    )
    post_join_plan = plan[: plan.index("BroadcastHashJoin")]
    assert post_join_plan.count("Exchange") == post_join_plan.count("Sort [") == 1


def test_telemetry_is_shuffled_and_sorted_once_without_broadcast(spark, odd_dir):
    with override_size_limits(spark, group_rows=10_000):
        plan = get_physical_plan(
            build_training_set(build_machine_history(read_fleet(spark, odd_dir)))
        )
    assert plan.count("Exchange") == plan.count("Sort [") == 1 and "Join" not in plan


def test_broadcast_joins_respect_row_limit(spark, odd_dir):
    with override_size_limits(spark, broadcast_rows=10):
        assert (
            get_physical_plan(machine_log_flags(spark, odd_dir)).count(
                "BroadcastHashJoin"
            )
            == 1
        )
    with override_size_limits(spark, broadcast_rows=0):
        assert not re.search(
            "Broadcast|Cartesian|SinglePartition",
            get_physical_plan(confusion_matrix(spark, odd_dir)),
        )


def test_rolling_features_and_scoring_share_one_map_in_arrow(spark, odd_dir):
    assert get_physical_plan(confusion_matrix(spark, odd_dir)).count("MapInArrow") == 1


@pytest.mark.parametrize("group_rows", [350, 10_000])
def test_models_over_broadcast_limit_are_joined_without_shuffling_features(
    spark, odd_dir, group_rows
):
    names = [
        "Machine1",
        "Machine2",
        "Machine3",
        "Machine04",
        "machine5",
        *(f"Machine{n}" for n in range(100, 130)),
    ]
    models = leaves(
        spark, **{name: index / 10 for index, name in enumerate(names)}
    ).union(leaves(spark, Machine2=1.0))
    broadcast_scorer = Scorer(models)
    key_cols = ["machineid", "tick"]
    with override_size_limits(spark, group_rows, broadcast_rows=20):
        history = with_counters_and_labels(
            build_machine_history(read_fleet(spark, odd_dir))
        )
        join_scorer = Scorer(models)
        for selection in ({}, {"where": "label = 1"}, {"last": 1}):
            [scorer], vectors = prepare_scoring_inputs(
                history, [join_scorer], key_cols, **selection
            )
            scored_df = scorer.score(vectors, key_cols)
            assert get_physical_plan(scored_df).count("MapInArrow") == 1
            assert_same_rows(
                scored_df,
                broadcast_scorer.score(
                    build_feature_vectors(history, [*key_cols, "machine"], **selection),
                    key_cols,
                ),
            )


def test_variants_are_broadcast_separately_when_total_exceeds_limit(spark):
    models = leaves(spark, fold0=-1.0, fold1=0.5, fold2=2.0)
    df = spark.range(50).selectExpr(
        "id", "'fold' || nullif(id % 5, 4) AS machine", "rpad(X'', 144) AS features"
    )
    expected_df = Scorer(models).score(df, ["id"])
    with override_size_limits(spark, broadcast_rows=2):
        scored_df = score_variants(df, models, ["id"])
        assert "Exchange" not in get_physical_plan(scored_df)
        assert_same_rows(scored_df, expected_df)


def test_compare_predictions_shuffles_batch_predictions_once(spark):
    batch_df = spark.range(6).selectExpr(
        "'rig' AS machine", "nullif(id, 0) AS tick", "0.5D AS prediction"
    )
    stream_df = materialize(
        batch_df.selectExpr(
            "machine", "tick + 3 AS tick", "prediction", "localtimestamp() AS instant"
        )
    )
    with override_size_limits(spark):
        comparison_df = compare_predictions(materialize(batch_df), stream_df)
        statuses = sorted(row.status for row in comparison_df.collect())
        assert "ReusedExchange" in get_physical_plan(comparison_df)
    assert statuses == ["batch_only"] * 4 + ["same"] * 2 + ["stream_only"] * 4


def test_scans_use_column_pruning_and_predicate_pushdown(spark, odd_dir):
    plan = get_physical_plan(telemetry_gaps(spark, odd_dir))
    assert "ReadSchema: struct<datetime:timestamp_ntz,machineid:bigint>" in plan
    filtered_plan = get_physical_plan(
        build_machine_history(read_fleet(spark, odd_dir).only([1, 2])).rows
    )
    assert re.search(
        r"telemetry.parquet.*PushedFilters: .*In\(machineid, \[1,2\]\)", filtered_plan
    )


def test_fast_path_parses_message_once_despite_downstream_filters(spark, odd_dir):
    assert (
        get_physical_plan(
            message_decode(spark, odd_dir).where("volt > 0 AND tick < 9")
        ).count("StructField(volt")
        == 1
    )


def test_latest_records_are_limited_before_shuffle(spark, odd_dir):
    assert re.search(
        r"WindowGroupLimit .*36, Partial",
        get_physical_plan(last_records_per_machine(spark, odd_dir)),
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark):
    assert new_scratch_path(spark, "table").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    context = SimpleNamespace(
        master="yarn", applicationId="other", getCheckpointDir=lambda: None
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(
            SimpleNamespace(sparkContext=context, conf={}), "table", scoped=False
        )


def test_job_with_materialized_output_cleans_up_intermediate_tables(spark, odd_dir):
    def list_scratch_tables() -> set[str]:
        return {
            path.name
            for path in Path(spark.conf.get("spark.checkpoint.dir")).glob(
                "wearwatch-*/*"
            )
        }

    tables_before = list_scratch_tables()
    with override_size_limits(spark):
        assert not training_table(spark, odd_dir).isEmpty()
    assert [name.split("-")[0] for name in list_scratch_tables() - tables_before] == [
        "output"
    ]


def test_job_sets_no_config_and_start_session_preserves_user_config(spark, odd_dir):
    session = spark.newSession()
    for option in SQL_DEFAULTS:
        session.conf.unset(option)
    conf_before = session.conf.getAll
    telemetry_gaps(session, odd_dir)
    assert session.conf.getAll == conf_before
    with options(spark, {"spark.sql.codegen.maxFields": 77}):
        start_session()
        assert spark.conf.get("spark.sql.codegen.maxFields") == "77"
