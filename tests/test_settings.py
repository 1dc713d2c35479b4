"""Test layered settings and the shared folder. All passwords are dummy values."""

from types import SimpleNamespace

import hypothesis
import pytest
from hypothesis import strategies as st

from logweir.errors import SettingsError
from logweir.reports.runs import effective_settings
from logweir.schemas import TABLE_SCHEMAS
from logweir.session import (
    CHECKPOINT_DIR,
    materialized,
    new_work_folder,
    session_settings,
    shared_folder,
    temporary_tables,
)
from logweir.settings import SOURCE_DEFAULTS, Settings, parse_properties
from tests.building import START, make_df
from tests.comparing import collect_sorted_rows


def test_properties_are_split_at_the_first_separator():
    lines = [
        "# a=1",
        " ! b=2",
        "",
        "=orphan",
        "c = x:y=z\t",
        "d:1",
        "d:2",
        "verbose",
        "e=",
    ]
    assert parse_properties(lines) == {"c": "x:y=z", "d": "2", "verbose": "", "e": ""}


@hypothesis.settings(max_examples=10, deadline=None, derandomize=True, database=None)
@hypothesis.given(st.lists(st.text("aA=: \t#!\n", max_size=6), min_size=30))
def test_effective_settings_report_matches_properties_parser(spark, lines):
    rows = [(1, "file", line_no, line) for line_no, line in enumerate(lines)]
    report_df = effective_settings(
        make_df(spark, rows, TABLE_SCHEMAS["run_properties"])
    )
    actual = dict(collect_sorted_rows(report_df, "setting_name", "setting_value"))
    assert actual == {**SOURCE_DEFAULTS, **parse_properties(lines)}


def test_higher_precedence_layers_override_lower_ones(spark, tmp_path):
    properties_file = tmp_path / "job.properties"
    properties_file.write_bytes(b"b=file\r\nc=file\r\nd=file\r\ne=file\r\n")
    jvm_system = spark._jvm.java.lang.System
    jvm_system.setProperty("logweir.c", "jvm")
    try:
        with session_settings(
            spark, {"spark.logweir.d": "spark", "spark.logweir.e": "spark"}
        ):
            settings = Settings.load(spark, str(properties_file), {"e": "override"})
    finally:
        jvm_system.clearProperty("logweir.c")
    actual = settings.with_defaults({"a": "default", "b": "default"})
    assert dict(actual) == {
        "a": "default",
        "b": "file",
        "c": "jvm",
        "d": "spark",
        "e": "override",
    }


def test_missing_properties_file_raises(spark, tmp_path):
    with pytest.raises(SettingsError, match="cannot read"):
        Settings.load(spark, str(tmp_path / "absent.properties"))


def test_typed_settings_treat_an_empty_value_as_unset():
    settings = Settings(
        {"n": "16", "empty": "", "flag": "True", "time": "2025-03-03T01:00+01:00"}
    )
    assert (settings.integer("n"), settings.integer("empty", 3)) == (16, 3)
    assert (settings.flag("flag"), settings.instant("time")) == (True, START)
    with pytest.raises(SettingsError, match="'empty' is required"):
        settings.instant("empty", required=True)


def test_credentials_are_redacted_in_output_and_errors():
    secret_keys = ("ssl.PassWord", "sasl.jaas.config", "kafka.ssl.keystore.key")
    settings = Settings(dict.fromkeys(secret_keys, "made-up"), {"topic": "t"})
    with pytest.raises(SettingsError) as exc_info:
        settings.integer("ssl.PassWord")
    assert "made-up" not in f"{settings} {exc_info.value} {exc_info.value.__cause__}"
    assert "'topic': 't'" in repr(settings)


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first, second = (new_work_folder(spark, "job") for _ in range(2))
    assert first != second
    assert first.startswith(spark.conf.get(CHECKPOINT_DIR))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match=CHECKPOINT_DIR):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_temporary_tables_are_deleted_on_scope_exit_unless_retained(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("logweir.session.shared_folder", lambda spark: str(tmp_path))
    materialized(spark.range(1), "outside")
    with temporary_tables(spark):
        result_df = materialized(
            materialized(spark.range(3), "step"), "result", lasting=True
        )
    remaining_tables = sorted(path.name.split("-")[0] for path in tmp_path.glob("*/*"))
    assert (remaining_tables, result_df.count()) == (["outside", "result"], 3)


def test_retained_table_is_deleted_on_outer_scope_exit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("logweir.session.shared_folder", lambda spark: str(tmp_path))
    with temporary_tables(spark):
        with temporary_tables(spark):
            result_df = materialized(spark.range(3), "result", lasting=True)
        assert result_df.count() == 3
    assert list(tmp_path.glob("*/*")) == []
