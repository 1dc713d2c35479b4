"""Test the CLI using the shared test SparkSession. The password is a dummy value."""

import logging
import os
import re
from pathlib import Path

import pytest

from logweir import cli
from logweir.launch import JOBS
from logweir.plans.catalog import QUERIES
from logweir.sinks.tables import BatchTable
from logweir.streaming.job import Job, RestartPolicy
from tests.building import START, call, record, write_tables
from tests.comparing import collect_sorted_rows


@pytest.fixture(autouse=True)
def own_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "tables",
        input_records=[record(1, b"a"), record(2, b"b"), record(3, None)],
        offset_commits=[("my-group", "t", 0, 2, START)],
        rest_calls=[call(1, offset=1)],
    )


@pytest.fixture
def run(data_dir, folder, tmp_path):
    """Return a CLI runner that uses a properties file with settings for all jobs."""
    properties_file = tmp_path / "job.properties"
    properties_file.write_text(f"""
        job.folder = {folder}
        source.path = {data_dir}/input_records.parquet
        commits.path = {data_dir}/offset_commits.parquet
        calls.path = {data_dir}/rest_calls.parquet
        lines.path = {data_dir}/stdout_lines.parquet
        start.time = 2025-03-03T00:00
        replay.time = 2025-03-03T00:00
        sinks = logweir.sinks.fanout:discard
        sasl.password = made-up
        """)

    def run_cli(job, *extra_args, command="run"):
        return cli.main(
            [command, job, "--properties", str(properties_file), *extra_args]
        )

    return run_cli


@pytest.fixture
def started(monkeypatch):
    """Stub ``Job.run`` to capture its arguments without running the streaming job."""
    run_calls = []
    monkeypatch.setattr(Job, "run", lambda *args: run_calls.append(args))
    return run_calls


def test_staged_job_runs_with_custom_transform(spark, run, folder, caplog):
    with caplog.at_level(logging.INFO):
        assert (
            run(
                "save-transform-call",
                "--once",
                "-Dtransform=pyspark.sql.functions:upper",
            )
            == 0
        )
    assert collect_sorted_rows(
        spark.read.parquet(f"{folder}/responses"), "response"
    ) == [("A",), ("B",)]
    assert "'sasl.password': '***'" in caplog.text
    assert "made-up" not in caplog.text


def test_status_job_logs_metrics(run, caplog):
    with caplog.at_level(logging.INFO):
        assert run("status-report", "--once") == 0
    assert "myCounter[0]=2, MyGauge[0]=2, myCounter[1]=0, MyGauge[1]=0" in caplog.text


def test_main_jobs_run_continuously_with_per_job_restart_policy(run, started):
    assert (
        run("status-report", "-D", "job.name=load test")
        == run("save-transform-call")
        == 0
    )
    (status_job, *status_options), (staged_job, *staged_options) = started
    assert (status_job.name, status_job.lanes, staged_job.stages.parallelism) == (
        "load test",
        2,
        16,
    )
    assert status_options == [5.0, RestartPolicy(3, 5.0)]
    assert staged_options == [5.0, RestartPolicy(3, 30.0)]


@pytest.mark.parametrize("job", [job for job in JOBS if job != "merge-files"])
def test_every_job_runs_from_its_settings(run, data_dir, folder, job):
    store_table = "stored_records" if job == "merge-store" else "stored_keys"
    store_path_arg = f"-Dstore.path={data_dir}/{store_table}.parquet"
    assert run(job, "--once", "-Drestart.attempts=0", store_path_arg) == 0
    assert os.listdir(folder)


@pytest.mark.parametrize("job", ["status-report", "resume", "latest-values"])
def test_result_command_is_read_only(run, data_dir, folder, job):
    assert (
        run(job, f"-Dstore.path={data_dir}/stored_keys.parquet", command="result") == 0
    )
    assert not os.path.exists(folder)


def test_merge_files_compacts_batch_table(spark, run, folder):
    table = BatchTable(spark, folder, "id bigint")
    for batch_id in range(3):
        table.write(spark.range(2), batch_id)
    assert run("merge-files", f"-Dtable.path={folder}") == 0
    assert [part.folder for part in table.parts()] == ["batch=0..1", "batch=2"]
    assert table.read().count() == 6


@pytest.mark.parametrize(
    ("setting", "complaint"),
    [
        ("parallelism=25", "from 1 to 24"),
        ("parallelism=many", "must be a whole number"),
        ("job.folder=", "'job.folder' is required"),
        ("source.path=", "'bootstrap.servers' is required"),
        ("transform=no.such:thing", "cannot load"),
        ("endpoint.url=endpoint.invalid", "http://"),
    ],
)
def test_rejects_invalid_settings_before_job_starts(
    run, folder, capsys, setting, complaint
):
    assert run("save-transform-call", "--once", "-D", setting) == cli.BAD_SETTINGS
    assert complaint in capsys.readouterr().err
    assert not os.path.exists(folder)


def test_failed_job_returns_error_code_and_logs_cause(run, caplog):
    assert (
        run("save-transform-call", "-Dstrict=true", "-Drestart.attempts=0")
        == cli.JOB_FAILED
    )
    assert "PoisonRecord: null_value at t/0/3" in caplog.text


def test_result_command_reads_job_output_with_same_settings(run, capsys):
    assert run("heavy-keys", "--once") == run("heavy-keys", command="result") == 0
    assert re.search(r"\| *k\| *3\| *3\|", capsys.readouterr().out)


def test_query_command_prints_or_writes_result(spark, data_dir, folder, capsys):
    assert cli.main(["query", "partition_offset_audit", data_dir]) == 0
    assert "rows_delivered" in capsys.readouterr().out
    assert (
        cli.main(["query", "partition_offset_audit", data_dir, "--output", folder]) == 0
    )
    assert collect_sorted_rows(spark.read.parquet(folder), "records") == [(3,)]


def test_list_command_and_readme_include_all_jobs_and_queries(capsys):
    assert cli.main(["list"]) == 0
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    for text in (capsys.readouterr().out, readme):
        assert {*JOBS, *QUERIES} - set(re.findall(r"[\w-]+", text)) == set()
