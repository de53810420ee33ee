"""The stages, the whole scoring run and the command line."""

import json
import logging
import os
import time

import pytest

from tests.books import write_input_tables
from tests.support import assert_same_rows, read_rows, run_sql
from worthcast import cli
from worthcast.domain import INPUT_TABLES
from worthcast.errors import MissingInputError, RunInProgressError
from worthcast.jobs import scoring_run
from worthcast.jobs.scoring_run_sql import RUN_SUMMARY
from worthcast.plans.book_sql import PREDICTED_VALUES
from worthcast.sources.csv import read_csv
from worthcast.sources.files import Files
from worthcast.sources.lease import exclusive_run
from worthcast.sources.workspace import Workspace


def make_flaky(function, times: int, calls: list):
    """The function, but failing on its first calls and noting each."""

    def call(*arguments):
        calls.append(function.__name__)
        if calls.count(function.__name__) <= times:
            raise OSError("storage is away")
        return function(*arguments)

    return call


def run_with_failures(spark, workspace, **failures) -> list[str]:
    """Run the scoring run, and return the stages that it called."""
    calls = []
    with pytest.MonkeyPatch.context() as patch:
        for name in (
            "store_cleaned_accounts",
            "store_feature_table",
            "store_predictions",
        ):
            patch.setattr(
                scoring_run,
                name,
                make_flaky(getattr(scoring_run, name), failures.get(name, 0), calls),
            )
        scoring_run.batch_scoring_run(spark, workspace)
    return calls


def test_a_run_retries_resumes_and_notices_new_input(spark, sample_dir, tmp_path):
    tables = {table: read_rows(sample_dir, table) for table in INPUT_TABLES}
    folder = write_input_tables(tmp_path / "in", sample_dir, **tables)
    workspace = Workspace(spark, folder, tmp_path / "out")

    with pytest.raises(OSError):
        run_with_failures(
            spark, workspace, store_cleaned_accounts=1, store_feature_table=2
        )
    assert run_with_failures(spark, workspace) == [
        "store_feature_table",
        "store_predictions",
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/run_summary"), run_sql(folder, RUN_SUMMARY)
    )
    os.remove(f"{folder}/quotes_train.parquet")
    assert run_with_failures(spark, workspace) == []

    os.utime(f"{folder}/quotes_test.parquet")
    assert run_with_failures(spark, workspace) == [
        "store_feature_table",
        "store_predictions",
    ]


def test_all_missing_inputs_are_named_before_anything_is_written(
    spark, sample_dir, tmp_path
):
    absent = {name: tmp_path / f"no_{name}" for name in ("quotes_test", "model_trees")}
    with pytest.raises(MissingInputError) as failure:
        scoring_run.batch_scoring_run(
            spark, Workspace(spark, sample_dir, tmp_path / "out", absent)
        )
    assert failure.value.missing == [str(path) for path in absent.values()]
    assert not (tmp_path / "out").exists()


def test_only_one_run_works_at_a_time(spark, sample_dir, tmp_path):
    with exclusive_run(Files(spark), f"{tmp_path}/_lease"), pytest.raises(
        RunInProgressError
    ):
        scoring_run.batch_scoring_run(spark, Workspace(spark, sample_dir, tmp_path))
    assert not list((tmp_path / "_lease").iterdir())


def test_a_lease_is_renewed_while_held_and_lapses_after_a_kill(spark, tmp_path):
    (tmp_path / "killed").touch()
    os.utime(tmp_path / "killed", (0, time.time() - 60))
    with exclusive_run(Files(spark), str(tmp_path), lease_seconds=2):
        time.sleep(2.5)
        with pytest.raises(RunInProgressError), exclusive_run(
            Files(spark), str(tmp_path), lease_seconds=2
        ):
            pass
    assert [path.name for path in tmp_path.iterdir()] == ["killed"]


@pytest.mark.parametrize(("value", "exit_code"), [(10.0, 0), (-10.0, 1)])
def test_only_a_valid_run_is_announced_and_succeeds(
    spark, sample_dir, tmp_path, caplog, value, exit_code
):
    constant = [
        {"tree_id": 0, "nodes": [{"node": 0, "leaf_value": value, "cover": 1.0}]}
    ]
    model = write_input_tables(tmp_path / "model", sample_dir, model_trees=constant)
    options = [
        "--input",
        sample_dir,
        "--output",
        f"{tmp_path}/out",
        "--location",
        f"model={model}",
    ]

    with caplog.at_level(logging.INFO, "worthcast"):
        assert cli.main(["batch_scoring_run", *options], spark) == exit_code
    assert ("mean_value=" in caplog.text) == (exit_code == 0)
    assert read_csv(spark, f"{tmp_path}/out/predictions").select(
        "account_value"
    ).distinct().collect() == [(value,)]


def test_a_report_takes_parameters_and_is_stored(spark, sample_dir, tmp_path):
    command = ["top_quoted_accounts", "--input", sample_dir]
    assert cli.main([*command, "--output", str(tmp_path), "--set", "k=3"], spark) == 0
    assert spark.read.parquet(f"{tmp_path}/reports/top_quoted_accounts").count() == 3
    with pytest.raises(SystemExit):
        cli.main([*command, "--set", "colour=red"], spark)


@pytest.mark.parametrize("job", [scoring_run.batch_scoring_run])
def test_scoring_fails_without_the_configured_encodings(
    spark, sample_dir, tmp_path, job
):
    with pytest.raises(MissingInputError, match="mistyped"):
        job(
            spark,
            Workspace(
                spark, sample_dir, locations={"encodings": tmp_path / "mistyped"}
            ),
        )
    assert not (tmp_path / "mistyped").exists()
