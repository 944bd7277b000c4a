"""Tests for scratch storage, concurrent execution and the CLI."""

from types import SimpleNamespace

import pytest

from ledgermill import cli, files
from ledgermill.session import default_setting
from ledgermill.workspace import (
    materialize,
    run_concurrently,
    scratch_scope,
    shared_folder,
)
from tests.samples import block, xrp
from tests.support import Stopped, stop, to_sorted_tuples


def make_fake_session(master, conf):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_shared_folder_has_no_local_fallback_on_cluster():
    assert (
        shared_folder(make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///x"}))
        == "hdfs:///x"
    )
    assert shared_folder(make_fake_session("local[2]", {}))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session("yarn", {}))


def test_materialize_writes_to_shared_folder(spark):
    df = materialize(spark.range(3))
    assert df.count() == 3
    assert all(
        shared_folder(spark).removeprefix("file:") in path for path in df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark, tmp_path):
    outer_df = materialize(spark.range(1))
    with scratch_scope(spark):
        (inner_df,) = run_concurrently(spark, lambda: materialize(spark.range(1)))
    assert not any(files.exists(spark, path) for path in inner_df.inputFiles())
    assert outer_df.count() == 1
    files.remove_temp_dir(spark, str(tmp_path))
    assert tmp_path.exists()


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    step_results = []
    with pytest.raises(Stopped):
        run_concurrently(
            spark, stop, lambda: step_results.append(spark.range(2).count())
        )
    assert step_results == [2]


def test_default_setting_does_not_override_session_config(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_value = spark.conf.get(configured_key)
    with default_setting(spark, configured_key, "77"), default_setting(
        spark, unset_key, "5"
    ):
        with default_setting(spark, unset_key, "5"):
            assert spark.conf.get(configured_key) == original_value
        assert spark.conf.get(unset_key) == "5"
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        original_value,
        None,
    )


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda master: spark)
    return lambda command_line: cli.main(command_line.split())


def test_cli_parses_options_and_saves_result(spark, command, land, output):
    source = land(xrp_transactions=[xrp(2, "A")], hack_history=[{"project_id": 1}])
    assert (
        command(f"xrp_consensus --source {source} --end 2024-01-04 --save {output}/a")
        == 0
    )
    assert spark.read.parquet(f"{output}/a").count() == 3
    assert (
        command(f"risk_state_after --source {source} --steps 2 3 --save {output}/b")
        == 0
    )
    assert to_sorted_tuples(spark.read.parquet(f"{output}/b"), "steps") == [(2,), (3,)]


def test_cli_fails_on_invalid_data_in_strict_mode(command, land, capsys):
    source = land(hbar_blocks=[block(-1)])
    assert command(f"hedera_blocks --source {source} --strict") == 1
    assert command(f"hedera_blocks --source {source}") == 0
    assert "range_start" in capsys.readouterr().out
