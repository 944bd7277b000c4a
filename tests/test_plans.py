"""Tests for the physical plan properties that the jobs rely on at scale."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from ledgermill.catalog import jobs
from ledgermill.operators.keys import skew_safe_join
from ledgermill.plans.hedera import lookups
from ledgermill.plans.hedera.blocks import (
    build_block_table,
    collect_block_time_spans,
    build_transaction_table,
)
from ledgermill.plans.stellar import tables as stellar
from ledgermill.plans.storage.bounds import to_text_spans
from ledgermill.plans.xrp import build, models
from ledgermill.session import default_setting
from ledgermill.sources import landed
from ledgermill.sources.responses import get_successful_pages, answers, parse_pages
from ledgermill.sources.rest import Provider, request_columns
from tests.samples import (
    LEDGER_ID_STRIDE,
    block,
    make_effects_response,
    make_effects_url,
    ledger,
    make_consensus_timestamp,
)
from tests.support import to_sorted_tuples


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a physical plan formatter, with auto-broadcast disabled to simulate large tables."""

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    with default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield explain


@pytest.mark.parametrize(
    "name",
    [
        "assign_blocks",
        "hedera_duplicate_submissions",
        "hedera_network_usage",
        "missing_details",
        "reconcile_block_counts",
        "risk_fisher_exact",
        "token_segments",
    ],
)
def test_jobs_use_equi_joins_without_broadcasts_or_python_udfs(
    spark, source, plan_of, name
):
    plan = plan_of(jobs()[name](spark, source))
    for operator in ("CartesianProduct", "NestedLoop", "Broadcast", "EvalPython"):
        assert operator not in plan


@pytest.mark.parametrize("name", ["hedera_state_changes", "check_chain_continuity"])
def test_long_histories_avoid_single_partition_sort(spark, source, plan_of, name):
    plan = plan_of(jobs()[name](spark, source))
    assert "_part" in plan
    assert "SinglePartition" not in plan


def test_skewed_partition_is_split_when_joining_to_aggregate(spark, plan_of):
    skewed_df = spark.range(60_000).selectExpr("id", "if(id % 10 = 0, id, 0) AS key")
    with (
        default_setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "9k"
        ),
        default_setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "9k"),
    ):
        joined_df = skew_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan_of(joined_df)


def test_metadata_column_is_pruned_when_transaction_result_is_unused(
    spark, source, plan_of
):
    plan = plan_of(build.xrp_active_addresses(spark, source))
    assert "meta_data" not in plan
    assert "Not(EqualTo(transaction_type,UNLModify))" in plan


def test_close_times_and_metadata_are_parsed_once(spark, source, plan_of):
    plan = plan_of(models.daily_totals(build.read_parsed(spark, source)))
    assert (plan.count("RLIKE"), plan.count("StructField(TransactionResult,")) == (1, 1)


def test_response_bodies_are_parsed_once_with_kind_filter_pushed_down(
    spark, source, plan_of
):
    responses_df = landed.API_RESPONSES.read(spark, source)
    documents_plan = plan_of(answers(responses_df, "effects"))
    pages_plan = plan_of(
        get_successful_pages(responses_df, ["effects"], "records", "next_url")
    )
    assert (
        documents_plan.count("from_json"),
        pages_plan.count("StructField(records,"),
    ) == (1, 1)
    assert all("EqualTo(kind,effects)" in plan for plan in (documents_plan, pages_plan))


def test_pages_with_different_schemas_are_parsed_in_one_scan(spark, source, plan_of):
    responses_df = landed.API_RESPONSES.read(spark, source)
    plan = plan_of(parse_pages(responses_df, ["actions", "state", "effects"]))
    assert plan.count("ReadSchema") == 1
    assert all(
        plan.count(f"StructField({name},") == 1
        for name in ("actions", "state", "records")
    )


def test_replay_scans_recorded_responses_once(spark, source, plan_of):
    requests_df = spark.range(3).select(
        request_columns(lit("block"), col("id").cast("string"))
    )
    provider = Provider.replaying(landed.API_RESPONSES.read(spark, source))
    plan = plan_of(provider.fetch(requests_df, ["block"]))
    assert (plan.count("ReadSchema"), plan.count("hashpartitioning")) == (1, 2)


@pytest.mark.parametrize(
    "detail", [lookups.MESSAGES, lookups.STATE_PROOFS], ids=lambda d: d.name
)
def test_detail_documents_are_parsed_once(spark, source, plan_of, detail):
    requests_df = detail.requests(landed.HBAR_TRANSACTIONS.read(spark, source))
    lookup = detail.serve(requests_df, detail.source.read(spark, source))
    assert plan_of(lookup.found).count("from_json") == 1


def test_effect_records_are_parsed_once(spark, source, plan_of):
    ledgers_df = landed.XLM_LEDGERS.read(spark, source)
    scan = stellar.scan_effects(landed.API_RESPONSES.read(spark, source), ledgers_df)
    assert plan_of(stellar.build_effect_table(scan)).count("StructField(records,") == 1


def test_pages_from_one_file_are_parsed_by_multiple_tasks(spark, land):
    # Random synthetic IDs make the response log too large to broadcast, as it is at scale.
    rng, sequences = random.Random(0), range(2, 92)
    effects = {
        n: [{"id": rng.randbytes(100).hex()} for _ in range(20)] for n in sequences
    }
    source = land(
        xlm_ledgers=[ledger(n) for n in sequences],
        api_responses=[
            make_effects_response(make_effects_url(n), effects[n]) for n in sequences
        ],
    )
    ledgers_df = landed.XLM_LEDGERS.read(spark, source)
    scan = stellar.scan_effects(landed.API_RESPONSES.read(spark, source), ledgers_df)
    effects_df = stellar.build_effect_table(scan).withColumn(
        "task", spark_partition_id()
    )
    with (
        default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "100k"),
        default_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        actual = to_sorted_tuples(effects_df, "ledger", "position", "id", "task")
    assert max(Counter(row[-1] for row in actual).values()) < len(actual) / 2
    assert [row[:-1] for row in actual] == [
        (n, position, effect["id"])
        for n in sequences
        for position, effect in enumerate(effects[n], 1)
    ]


def test_ingestion_pushes_down_bounds_and_deduplicates_before_shuffle(
    spark, land, plan_of
):
    source = land(hbar_blocks=[block(1)], xlm_ledgers=[ledger(5)])
    blocks_df = build_block_table(landed.HBAR_BLOCKS.read(spark, source))
    ledgers_df = stellar.build_ledger_table(landed.XLM_LEDGERS.read(spark, source))
    dfs_by_lower_bound = {
        f"consensus_timestamp,{make_consensus_timestamp(1)}": build_transaction_table(
            landed.HBAR_TRANSACTIONS.read(spark, source), blocks_df
        ),
        "ledger,5": stellar.transaction_table(
            landed.XLM_TRANSACTIONS.read(spark, source), ledgers_df, False
        ),
        f"paging_token,{5 * LEDGER_ID_STRIDE}": stellar.build_operation_table(
            landed.XLM_OPERATIONS.read(spark, source), ledgers_df, False
        ),
    }
    for bound, df in dfs_by_lower_bound.items():
        plan = plan_of(df)
        assert f"GreaterThanOrEqual({bound})" in plan
        assert "row_number(), 1, Partial" in plan


@pytest.mark.parametrize(
    ("detail", "bound"),
    [
        (
            lookups.CONTRACT_RESULTS,
            f"GreaterThanOrEqual(timestamp,{make_consensus_timestamp(1)})",
        ),
        (
            lookups.MESSAGES,
            f"GreaterThanOrEqual(url,/api/v1/topics/messages/{make_consensus_timestamp(1)})",
        ),
        (
            lookups.TOKENS,
            f"LessThanOrEqual(modified_timestamp,{make_consensus_timestamp(2)})",
        ),
    ],
)
def test_time_bounds_are_pushed_down_to_detail_sources(
    spark, source, plan_of, detail, bound
):
    assert bound in plan_of(
        detail.landed_for(
            spark,
            source,
            {"0"},
            [(make_consensus_timestamp(1), make_consensus_timestamp(2))],
        )
    )


def test_time_spans_exclude_gap_between_distant_blocks(spark, land):
    source = land(hbar_blocks=[block(1), block(3601), block(90_000)])
    assert collect_block_time_spans(
        build_block_table(landed.HBAR_BLOCKS.read(spark, source))
    ) == [
        (make_consensus_timestamp(1), make_consensus_timestamp(3601, 999_999_999)),
        (
            make_consensus_timestamp(90_000),
            make_consensus_timestamp(90_000, 999_999_999),
        ),
    ]


def test_text_spans_are_split_by_digit_count():
    assert list(to_text_spans([(98, 1001)])) == [
        ("98", "99"),
        ("100", "999"),
        ("1000", "1001"),
    ]


def test_read_prunes_unselected_range_partitions(spark, land):
    source = land(hbar_blocks=[block(7200)])
    for number in (0, 3600):
        partition_dir = f"{landed.HBAR_BLOCKS.path(source)}/range_start={number}"
        spark.range(number, number + 1).toDF("number").write.parquet(partition_dir)
    assert to_sorted_tuples(
        landed.HBAR_BLOCKS.read(spark, source, {"3600"}), "number"
    ) == [(3600,), (7200,)]
