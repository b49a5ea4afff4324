"""Tests for running jobs from the CLI and on empty input tables."""

import inspect

import pytest
from pyspark.sql import DataFrame

from tests.support import submit_for_each_test
from wearwatch.__main__ import discover_jobs, build_parser, main
from wearwatch.plans.scoring import model_registry_load

TABLE_JOBS = {
    name: function
    for name, function in discover_jobs().items()
    if "data_dir" in (signature := inspect.signature(function)).parameters
    and signature.return_annotation is DataFrame
}


def test_parser_maps_job_parameters_to_typed_arguments():
    args = build_parser().parse_args(
        ["serve", "--brokers", "broker:9092", "--clock-lag-seconds", "5", "--strict"]
    )
    assert (args.brokers, args.clock_lag_seconds, args.strict, args.drain) == (
        "broker:9092",
        5,
        True,
        False,
    )
    assert (args.input, args.interval) == ("input", 4.0)
    assert all(name in build_parser().format_help() for name in discover_jobs())


def test_command_runs_job_and_saves_result(spark, odd_dir, tmp_path):
    main(
        [
            "machine_history_export",
            odd_dir,
            "--machines",
            "3",
            "4",
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert dict(
        spark.read.parquet(f"{tmp_path}/result").groupBy("machineid").count().collect()
    ) == {3: 35, 4: 36}


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    return submit_for_each_test(
        request, lambda name: TABLE_JOBS[name](spark, empty_dir).collect()
    )
