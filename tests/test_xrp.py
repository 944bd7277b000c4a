"""Tests for full and incremental XRP usage builds under the legacy and corrected rules."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from ledgermill.catalog import load_sql
from ledgermill.plans.xrp import build, incremental
from ledgermill.plans.xrp.loads import RewrittenLoadError
from ledgermill.plans.xrp.state import AppendOnlyModels, RevisedModels
from tests.samples import write_tables, xrp
from tests.support import (
    Stopped,
    assert_same_rows,
    list_data_files,
    query_sql,
    stop,
    to_sorted_tuples,
)

FIVE_DAY_TRANSACTIONS = [
    xrp(1, "A", "EscrowCreate"),
    xrp(1, "B", "EscrowCreate"),
    xrp(1, "A", "EscrowFinish", fee=12),
    xrp(2, "A", "EscrowCreate"),
    xrp(2, "B", won=False, fee=15),
    xrp(4, "C", won=False, fee=20),
    xrp(4, "A", "EscrowCancel", won=False),
    xrp(5, "Z", "UNLModify", fee=0),
    xrp(5, "B", "EscrowCreate"),
    xrp(5, "C", "EscrowCancel"),
]

LEGACY_METRICS = {
    "active_addresses": [2, 2, 0, 2, 2],
    "new_addresses": [2, 0, 0, 1, 1],
    "returning_addresses": [0, 0, 0, 1, 1],
    "total_transactions": [3, 2, 0, 2, 3],
    "successful_transactions": [3, 1, 0, 0, 3],
    "unsuccessful_transactions": [0, 1, 0, 0, 0],
    "transaction_fees": [Decimal(drops) / 10**6 for drops in (32, 25, 0, 30, 20)],
    "active_contracts": [1, 0, 0, 0, 1],
    "new_contracts_deployed": [2, 1, 0, 0, 1],
}

CORRECTED_METRICS = LEGACY_METRICS | {
    "new_addresses": [2, 0, 0, 1, 0],
    "returning_addresses": [0, 2, 0, 1, 2],
    "unsuccessful_transactions": [0, 1, 0, 2, 0],
    "active_contracts": [1, 2, 2, 2, 2],
}

SECOND_LOAD = [
    xrp(1, "C", "EscrowFinish", load=2),
    xrp(5, "B", load=2),
    xrp(6, "D", "EscrowCreate", load=2),
    xrp(6, "D", "EscrowCancel", load=2),
]


def collect_metric_series(usage_df):
    """Return each metric's values in row order. The input must already be sorted by date."""
    return usage_df.select(*LEGACY_METRICS).toArrow().to_pydict()


def test_legacy_rules_produce_expected_metrics(spark, land, output):
    source = land(
        xrp_transactions=[
            *FIVE_DAY_TRANSACTIONS,
            xrp(1, "Q", close_time_human="yesterday"),
        ]
    )
    assert (
        collect_metric_series(build.xrp_network_usage(spark, source, output))
        == LEGACY_METRICS
    )

    def read_output(name):
        return spark.read.parquet(f"{output}/xrp/{name}")

    assert read_output("transactions/date=2024-01-04").count() == 2
    assert to_sorted_tuples(read_output("first_seen"), "account") == [
        ("A",),
        ("B",),
        ("C",),
        ("Z",),
    ]
    assert to_sorted_tuples(
        read_output("reports/unreadable_close_times"), "account"
    ) == [("Q",)]
    assert (
        to_sorted_tuples(read_output("reports/xrp_network_usage_tests"), "passed")
        == [(True,)] * 23
    )


def test_corrected_rules_produce_expected_metrics(spark, land):
    source = land(xrp_transactions=FIVE_DAY_TRANSACTIONS)
    assert (
        collect_metric_series(build.xrp_network_usage_corrected(spark, source))
        == CORRECTED_METRICS
    )


def test_metrics_account_for_history_before_start_date(spark, land):
    source = land(xrp_transactions=FIVE_DAY_TRANSACTIONS)
    date_range = {"start": date(2024, 1, 4), "end": date(2024, 1, 6)}
    metrics = collect_metric_series(
        build.xrp_network_usage_corrected(spark, source, **date_range)
    )
    assert metrics["new_addresses"] == [1, 0, 0]
    assert metrics["active_contracts"] == [2, 2, 2]


def test_failed_column_test_is_reported_without_modifying_rows(
    spark, land, output, caplog
):
    source = land(xrp_transactions=[xrp(1, "A", "EscrowCancel")])
    assert (
        build.xrp_network_usage_corrected(spark, source, output)
        .first()
        .active_contracts
        == -1
    )
    test_results_df = spark.read.parquet(
        f"{output}/xrp_corrected/reports/xrp_network_usage_tests"
    )
    failed_tests = to_sorted_tuples(
        test_results_df.filter("NOT passed"), "column_name", "test"
    )
    assert failed_tests == [("active_contracts", "accepted_range")]
    assert "xrp_network_usage_tests" in caplog.text


@pytest.mark.parametrize(
    ("job", "models", "step"),
    [
        (
            incremental.incremental_network_usage,
            AppendOnlyModels,
            "extend_new_addresses",
        ),
        (incremental.incremental_daily_corrected, RevisedModels, "merge_totals"),
        (
            incremental.incremental_first_seen_corrected,
            RevisedModels,
            "merge_first_seen",
        ),
    ],
)
def test_interrupted_run_recovers_and_rerun_is_idempotent(
    spark, land, output, monkeypatch, job, models, step
):
    source = land(xrp_transactions=FIVE_DAY_TRANSACTIONS)
    job(spark, source, output)
    land(xrp_transactions=SECOND_LOAD)
    first_run_files = {
        path for path in list_data_files(Path(output)) if "run=1" in path.parts
    }
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(models, step, stop)
        job(spark, source, output)

    result = job(spark, source, output).toArrow()
    assert_same_rows(result, query_sql(load_sql(job.__name__), source))
    files_after_retry = list_data_files(Path(output))
    assert first_run_files < files_after_retry
    assert_same_rows(job(spark, source, output).toArrow(), result)
    assert list_data_files(Path(output)) == files_after_retry


def test_initial_run_over_all_loads_matches_full_build(spark, land):
    source = land(xrp_transactions=FIVE_DAY_TRANSACTIONS + SECOND_LOAD)
    usage_df = incremental.incremental_network_usage(spark, source, at_once=True)
    assert_same_rows(
        usage_df.toArrow(), query_sql(load_sql("xrp_network_usage"), source)
    )


@pytest.mark.parametrize("at_once", [False, True])
def test_interrupted_run_resumes_with_original_loads(
    spark, land, output, monkeypatch, at_once
):
    job = incremental.incremental_daily_corrected
    source = land(xrp_transactions=FIVE_DAY_TRANSACTIONS + SECOND_LOAD)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(RevisedModels, "merge_totals", stop)
        job(spark, source, output, at_once=True)
    land(xrp_transactions=[xrp(2, "E", load=3)])
    result = job(spark, source, output, at_once=at_once).drop("load_no").toArrow()
    assert_same_rows(
        result, query_sql(load_sql(job.__name__), source).drop_columns("load_no")
    )


@pytest.mark.parametrize(
    "job",
    [
        incremental.incremental_daily_corrected,
        incremental.incremental_first_seen_corrected,
        incremental.incremental_active_contracts_corrected,
    ],
)
def test_load_split_across_two_runs_matches_full_build(spark, land, output, job):
    job(spark, land(xrp_transactions=FIVE_DAY_TRANSACTIONS[1::2] + SECOND_LOAD), output)
    source = land(xrp_transactions=[*FIVE_DAY_TRANSACTIONS[::2], xrp(2, "E", load=3)])
    result = job(spark, source, output).toArrow()
    assert_same_rows(result, query_sql(load_sql(job.__name__), source))


def test_rewritten_files_are_not_double_counted(spark, land, output, tmp_path):
    job = incremental.incremental_daily_corrected
    expected = to_sorted_tuples(
        job(spark, land(xrp_transactions=FIVE_DAY_TRANSACTIONS), output)
    )
    compacted_source = write_tables(
        tmp_path / "compacted", xrp_transactions=FIVE_DAY_TRANSACTIONS
    )
    assert to_sorted_tuples(job(spark, compacted_source, output)) == expected
    with pytest.raises(RewrittenLoadError):
        job(
            spark,
            write_tables(
                tmp_path / "grown", xrp_transactions=2 * FIVE_DAY_TRANSACTIONS
            ),
            output,
        )


def test_run_reads_account_days_only_for_affected_dates(spark, land, output):
    job = incremental.incremental_daily_corrected
    job(spark, land(xrp_transactions=[xrp(1, "A"), xrp(2, "A", load=2)]), output)
    for path in list_data_files(
        Path(output, "xrp_incremental_corrected/account_days/run=1")
    ):
        path.write_text("damaged for the test, so that opening it fails")
    result_df = job(
        spark, land(xrp_transactions=[xrp(2, "A", load=3), xrp(2, "B", load=3)]), output
    )
    assert to_sorted_tuples(result_df, "total_transactions", "active_addresses") == [
        (1, 1),
        (3, 2),
    ]


def test_late_arriving_row_rewrites_balance_only_from_its_date_onward(
    spark, land, output
):
    source = land(
        xrp_transactions=[*FIVE_DAY_TRANSACTIONS, xrp(4, "A", "EscrowFinish", load=2)]
    )
    incremental.incremental_active_contracts_corrected(spark, source, output)
    rewritten_df = spark.read.parquet(
        f"{output}/xrp_incremental_corrected/active_contracts/run=2"
    )
    expected = [(date(2024, 1, 4), 1), (date(2024, 1, 5), 1)]
    assert to_sorted_tuples(rewritten_df, "date", "active_contracts") == expected
