"""Tests for ingestion job outputs, reports and incremental reruns."""

from pathlib import Path

import pytest

from ledgermill.chains import HEDERA, STELLAR
from ledgermill.plans.api.batches import read_batches, union_batches
from ledgermill.plans.hedera import lookups
from ledgermill.plans.hedera.blocks import hedera_blocks
from ledgermill.plans.hedera.ingest import hedera_ingest
from ledgermill.plans.stellar.ingest import (
    stellar_ingest,
    stellar_ledgers,
    stellar_trades,
)
from ledgermill.plans.storage import maintenance
from ledgermill.sinks.manifest import Manifest
from ledgermill.sinks.reports import IncompleteRunError
from ledgermill.sources.csv import read_nested_csv
from ledgermill.sources.landed import HBAR_TOKENS, HBAR_TRANSACTIONS, XLM_OPERATIONS
from ledgermill.workspace import run_concurrently
from tests.samples import (
    make_actions_url,
    block,
    make_effects_response,
    make_effects_url,
    hbar,
    ledger,
    message,
    make_consensus_timestamp,
    operation,
    make_response,
    make_trade,
    make_xlm_transaction,
)
from tests.support import Stopped, list_data_files, stop, to_sorted_tuples


@pytest.mark.parametrize(
    ("first", "last", "count"), [(0, 0, 1), (0, 100, 101), (3599, 3600, 2)]
)
def test_block_bounds_are_inclusive(spark, land, first, last, count):
    source = land(
        hbar_blocks=[block(number) for number in (*range(150), 3599, 3600, 3601)]
    )
    assert hedera_blocks(spark, source, first=first, last=last).count() == count


def test_partial_range_reload_preserves_existing_rows(spark, land, output):
    source = land(xlm_ledgers=[ledger(sequence) for sequence in range(2, 901)])
    assert stellar_ledgers(spark, source, output).count() == 899
    assert stellar_ledgers(spark, source, output, first=10, last=19).count() == 10
    assert spark.read.parquet(f"{output}/stellar/ledgers").count() == 899


def test_hedera_ingest_reports_failures_and_reruns_only_selected_ranges(
    spark, land, output
):
    chain_dir = f"{output}/hedera"
    source = land(
        hbar_blocks=[block(1), block(3601), block(10799)],
        hbar_transactions=[
            hbar(make_consensus_timestamp(s), "CONSENSUSSUBMITMESSAGE")
            for s in (1, 3601, 10799)
        ],
        api_responses=[
            message(make_consensus_timestamp(1)),
            message(make_consensus_timestamp(3601), status=503),
        ],
    )
    with pytest.raises(IncompleteRunError):
        hedera_ingest(spark, source, output, strict=True)
    assert Manifest(spark, chain_dir).done().isEmpty()
    report_df = spark.read.parquet(f"{chain_dir}/reports/missing_details")
    assert to_sorted_tuples(report_df, "target", "consensus_timestamp", "reason") == [
        ("messages", make_consensus_timestamp(3601), "failed"),
        ("state_proofs", make_consensus_timestamp(1), "not_requested"),
        ("state_proofs", make_consensus_timestamp(3601), "not_requested"),
    ]

    first_range_files = list_data_files(Path(chain_dir, "messages", "range_start=0"))
    land(api_responses=[message(make_consensus_timestamp(3601), attempt=2)])
    summary_df = hedera_ingest(spark, source, output, first=3700)
    assert summary_df.count() == 9
    assert to_sorted_tuples(
        summary_df.filter("row_count > 0"), "range_start", "table_name", "row_count"
    ) == [
        (3600, "blocks", 1),
        (3600, "messages", 1),
        (3600, "transactions", 1),
    ]
    assert to_sorted_tuples(Manifest(spark, chain_dir).done()) == [(3600, 2)]
    assert (
        list_data_files(Path(chain_dir, "messages", "range_start=0"))
        == first_range_files
    )
    for name, table in {
        "transactions": HBAR_TRANSACTIONS,
        "tokens": HBAR_TOKENS,
    }.items():
        columns = spark.read.parquet(f"{chain_dir}/{name}").columns
        assert set(columns) >= set(table.read(spark, source).columns)


def test_stellar_ingest_loads_new_ranges_as_chain_head_advances(spark, land, output):
    chain_dir = f"{output}/stellar_corrected"
    source = land(
        xlm_ledgers=[ledger(2, (1, 0, 1, 1)), ledger(722), ledger(1441)],
        xlm_transactions=[make_xlm_transaction(2), make_xlm_transaction(722)],
        api_responses=[
            make_effects_response(
                make_effects_url(2), [{"type": "new_kind", "shares": "3"}]
            )
        ],
    )
    options = {"corrected": True, "skip_done": True}
    first_run_df = stellar_ingest(spark, source, output, **options).filter(
        "table_name = 'transactions'"
    )
    assert to_sorted_tuples(first_run_df, "range_start", "row_count") == [(2, 1)]
    first_run_files = list_data_files(Path(chain_dir, "transactions"))

    land(xlm_ledgers=[ledger(2161)])
    second_run_df = stellar_ingest(spark, source, output, **options).filter(
        "table_name = 'transactions'"
    )
    assert to_sorted_tuples(second_run_df, "range_start", "row_count") == [(722, 1)]
    assert first_run_files < list_data_files(Path(chain_dir, "transactions"))
    assert '"shares":"3"' in spark.read.parquet(f"{chain_dir}/effects").first().record
    incomplete_scans_df = spark.read.parquet(
        f"{chain_dir}/reports/incomplete_effect_scans"
    )
    assert to_sorted_tuples(incomplete_scans_df, "ledger", "url") == [
        (n, make_effects_url(n)) for n in (722, 1441)
    ]


def read_stored_tables(spark, chain_dir: str) -> dict[str, list[str]]:
    table_paths = (
        path
        for path in Path(chain_dir).iterdir()
        if path.name not in ("manifest", "reports")
    )
    return {
        path.name: sorted(map(str, spark.read.parquet(str(path)).collect()))
        for path in table_paths
    }


HEDERA_BATCHES = (
    {
        "hbar_blocks": [block(number) for number in (1, 3601, 7201, 14399)],
        "hbar_transactions": [
            hbar(make_consensus_timestamp(s), "CONSENSUSSUBMITMESSAGE")
            for s in (1, 3601, 7202)
        ],
        "api_responses": [message(make_consensus_timestamp(3601), status=503)],
    },
    {
        "hbar_blocks": [block(1), block(7202)],
        "api_responses": [message(make_consensus_timestamp(3601), attempt=2)],
    },
)
STELLAR_BATCHES = (
    {
        "xlm_ledgers": [ledger(sequence) for sequence in (2, 722, 1442, 2881)],
        "xlm_transactions": [make_xlm_transaction(2), make_xlm_transaction(1443)],
    },
    {
        "xlm_ledgers": [ledger(2), ledger(1443)],
        "api_responses": [
            make_effects_response(make_effects_url(722), [{"type": "late"}])
        ],
    },
)
# Every height is missing rows. The late batch adds only a duplicate for the first height,
# some of the missing rows for the second, and all of them for the third.
LATE_HEDERA_ROWS = (
    {
        "hbar_blocks": [
            block(1, count=2),
            block(3601, count=3),
            block(7201),
            block(14399),
        ],
        "hbar_transactions": [
            hbar(make_consensus_timestamp(1)),
            hbar(make_consensus_timestamp(3601), result="DUPLICATE_TRANSACTION"),
        ],
    },
    {
        "hbar_transactions": [
            hbar(make_consensus_timestamp(1)),
            hbar(make_consensus_timestamp(3601, 5)),
            hbar(make_consensus_timestamp(7201)),
        ]
    },
)
LATE_STELLAR_ROWS = (
    {
        "xlm_ledgers": [ledger(sequence) for sequence in (2, 722, 1442, 2881)],
        "xlm_transactions": [
            make_xlm_transaction(2),
            make_xlm_transaction(1442),
            make_xlm_transaction(1442, 8192),
        ],
    },
    {
        "xlm_transactions": [make_xlm_transaction(2), make_xlm_transaction(722)],
        "xlm_operations": [operation(1442)],
    },
)
# Count reconciliation cannot detect these missing rows: ledgers have no trade count,
# and all other counts on these ledgers are null.
NULL_COUNT_STELLAR_ROWS = (
    {
        "xlm_ledgers": [
            ledger(sequence, (None,) * 4) for sequence in (2, 722, 1442, 2881)
        ],
        "xlm_transactions": [make_xlm_transaction(2), make_xlm_transaction(1442)],
        "xlm_trades": [make_trade(2, 0, fetched_for=2)],
    },
    {
        "xlm_trades": [make_trade(722, 0, fetched_for=722)],
        "xlm_transactions": [make_xlm_transaction(1442, 8192)],
    },
)


@pytest.mark.parametrize(
    ("job", "chain", "deliveries"),
    [
        pytest.param(hedera_ingest, HEDERA, HEDERA_BATCHES, id="hedera"),
        pytest.param(stellar_ingest, STELLAR, STELLAR_BATCHES, id="stellar"),
        pytest.param(hedera_ingest, HEDERA, LATE_HEDERA_ROWS, id="hedera rows"),
        pytest.param(stellar_ingest, STELLAR, LATE_STELLAR_ROWS, id="stellar rows"),
        pytest.param(
            stellar_ingest, STELLAR, NULL_COUNT_STELLAR_ROWS, id="undeclared rows"
        ),
    ],
)
def test_incremental_run_reprocesses_only_ranges_with_late_arriving_data(
    spark, land, output, job, chain, deliveries
):
    first_range, second_range, third_range = (
        chain.first_height + n * chain.range_size for n in range(3)
    )
    job(spark, land(**deliveries[0]), output, skip_done=True)
    first_range_files = {
        path
        for path in list_data_files(Path(output))
        if f"range_start={first_range}" in path.parts
    }

    source = land(**deliveries[1])
    reprocessed_df, _ = run_concurrently(
        spark,
        lambda: job(spark, source, output, skip_done=True),
        lambda: job(spark, source, f"{output}-fresh"),
    )
    assert set(to_sorted_tuples(reprocessed_df, "range_start")) == {
        (second_range,),
        (third_range,),
    }
    assert first_range_files < list_data_files(Path(output))
    full_load_tables = read_stored_tables(spark, f"{output}-fresh/{chain.slug}")
    assert read_stored_tables(spark, f"{output}/{chain.slug}") == full_load_tables


def test_empty_stellar_table_is_written_to_stellar_range_partition(spark, land, output):
    stellar_trades(spark, land(xlm_ledgers=[ledger(800)]), output)
    assert {
        path.parent.name for path in list_data_files(Path(output, "stellar/trades"))
    } == {"range_start=722"}


def test_detail_lookups_preserve_fields_not_in_schema(spark, land):
    submit_message = hbar(make_consensus_timestamp(1), "CONSENSUSSUBMITMESSAGE")
    contract_call = hbar(
        make_consensus_timestamp(2), "CONTRACTCALL", "C", transaction_id="t"
    )
    extra_fields = {"new": {"n": 1}}
    source = land(
        hbar_transactions=[submit_message, contract_call],
        api_responses=[
            message(make_consensus_timestamp(1), body=extra_fields),
            make_response(
                make_actions_url("t"), "actions", {"actions": [extra_fields]}
            ),
            make_response(
                "/api/v1/transactions/t/stateproof", "stateproof", extra_fields
            ),
        ],
    )
    for detail in (lookups.MESSAGES, lookups.CONTRACT_ACTIONS, lookups.STATE_PROOFS):
        assert to_sorted_tuples(detail.serve_all(spark, source).found, "record") == [
            ('{"new":{"n":1}}',)
        ]


def test_trades_are_dropped_when_range_becomes_invalid(spark, land, output):
    source = land(xlm_ledgers=[ledger(2)], xlm_trades=[make_trade(2, 0, fetched_for=2)])
    assert stellar_trades(spark, source, output).count() == 1
    land(xlm_ledgers=[ledger(4)])
    assert stellar_trades(spark, source, output).isEmpty()
    report_df = spark.read.parquet(f"{output}/stellar/reports/ranges_without_trades")
    assert to_sorted_tuples(report_df, "range_start", "sequence") == [(2, 4)]


def test_resumed_backfill_skips_committed_ranges(spark, land, output, monkeypatch):
    source = land(
        xlm_transactions=[
            make_xlm_transaction(2),
            make_xlm_transaction(722),
            make_xlm_transaction(722),
            make_xlm_transaction(723),
            make_xlm_transaction(1442),
        ]
    )
    original_replace_partitions = maintenance.replace_partitions

    def fail_after_second_range(df, *args):
        original_replace_partitions(df, *args)
        if Path(output, "backfill", "transactions", "range_start=722").exists():
            stop()

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(maintenance, "replace_partitions", fail_after_second_range)
        maintenance.backfill_transactions(spark, source, output, ranges_per_commit=1)
    committed_files = list_data_files(
        Path(output, "backfill", "transactions", "range_start=2")
    )

    resumed_df = maintenance.backfill_transactions(spark, source, output)
    expected = [(2, 1, 1), (722, 2, 2), (1442, 2, 1)]
    assert (
        to_sorted_tuples(resumed_df, "range_start", "run_no", "row_count") == expected
    )
    assert (
        list_data_files(Path(output, "backfill", "transactions", "range_start=2"))
        == committed_files
    )


def test_repair_rewrites_only_partitions_with_duplicates(spark, land, tmp_path):
    source = land(xlm_operations=[operation(2), operation(722), operation(722)])
    operations_df = maintenance.with_token_and_range(XLM_OPERATIONS.read(spark, source))
    table_path = tmp_path / "operations"
    maintenance.replace_partitions(operations_df, str(table_path), ["token"])
    clean_range_files = list_data_files(table_path / "range_start=2")
    audit_df = maintenance.repair_duplicate_ranges(
        operations_df, str(table_path), ["token"], ["token"]
    )
    assert to_sorted_tuples(audit_df) == [(2, 1, False), (722, 2, True)]
    assert spark.read.parquet(str(table_path)).count() == 2
    assert list_data_files(table_path / "range_start=2") == clean_range_files


def test_csv_export_round_trips_stored_table(spark, land, output):
    ledgers = [
        ledger(2),
        ledger(722, total_coins="922337203685.4775807", fee_pool="0.0000001"),
    ]
    stellar_ledgers(spark, land(xlm_ledgers=ledgers), output)
    table_path = f"{output}/stellar/ledgers"
    counts_df = maintenance.export_table_csv(
        spark, table_path, output, order=("sequence",), first=722
    )
    assert to_sorted_tuples(counts_df) == [(722, 1)]
    stored_df = spark.read.parquet(table_path).filter("sequence = 722")
    exported_df = read_nested_csv(
        spark, f"{output}/export/ledgers_csv", stored_df.schema
    )
    assert to_sorted_tuples(exported_df) == to_sorted_tuples(stored_df)


def test_each_effect_batch_has_its_own_schema(spark, land, output):
    records = [
        {"type": "a", "amount": "1"},
        {"type": "b", "weight": 2},
        {"position": "x"},
    ]
    source = land(api_responses=[make_effects_response(make_effects_url(2), records)])
    assert union_batches(spark, source, output).count() == 3
    batch_dfs = [
        spark.read.parquet(str(path))
        for path in Path(output, "effects_by_type").iterdir()
    ]
    assert sorted(
        batch_df.drop("url", "position").columns for batch_df in batch_dfs
    ) == [
        ["amount", "type"],
        ["record_position"],
        ["type", "weight"],
    ]


def test_empty_batch_adds_columns_but_no_rows(spark, output):
    spark.range(1).toDF("a").write.parquet(f"{output}/full")
    spark.range(0).toDF("b").write.parquet(f"{output}/empty")
    merged_df = read_batches(spark, [f"{output}/empty", f"{output}/full"], "c string")
    assert to_sorted_tuples(merged_df, "a", "b", "c") == [(0, None, None)]
