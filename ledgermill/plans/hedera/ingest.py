"""The Hedera ingestion job."""

from collections.abc import Sequence
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgermill.chains import HEDERA
from ledgermill.functions.times import NANOS_PER_SECOND, consensus_nanos
from ledgermill.operators.nested import union_by_name
from ledgermill.plans.hedera import lookups
from ledgermill.plans.hedera.blocks import (
    BLOCK_ORDER,
    CONSENSUS_ORDER,
    collect_block_extents,
    build_block_table,
    short_blocks,
    build_transaction_table,
    with_consensus_ns,
)
from ledgermill.plans.hedera.lookups import DetailSpec, LookupResult
from ledgermill.plans.storage.bounds import (
    collect_extents,
    merge_extents,
    compute_split_points,
)
from ledgermill.plans.storage.ingest import IngestRun, UnresolvedReport
from ledgermill.sinks.ranges import RANGE, SplitPoints, collect_partition_values
from ledgermill.sources.landed import HBAR_BLOCKS, HBAR_TRANSACTIONS
from ledgermill.workspace import materialize, output_folder, run_concurrently

_REQUEST_REPORT_SCHEMA = """
    target string, consensus_timestamp string, transaction_id string, range_start bigint,
    request_key string
"""
_BLOCK_REPORT_SCHEMA = """
    number bigint, range_start bigint, timestamp_from string, timestamp_to string, count bigint,
    transactions bigint
"""


def hedera_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    first: int | None = None,
    last: int | None = None,
    fetched_states: bool = False,
    skip_done: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Ingest the block ranges behind the chain head into nine tables and return their inventory.

    Detail requests come from the transactions in the run's blocks, but are resolved against all
    landed data. Unresolved requests are reported; with ``strict`` they also fail the run before its
    ranges are marked as done. Contract storage is derived from the writes in the landed results.
    Use ``fetched_states`` if those results do not go back to the start of the chain.

    Blocks with fewer transactions than they declare are also reported, but never fail the run.
    ``skip_done`` makes the run incremental: it processes new ranges and reprocesses those with a
    late-arriving block, transaction for a reported block or response to a reported request.
    """
    states_spec = (
        lookups.FETCHED_CONTRACT_STATES if fetched_states else lookups.CONTRACT_STATES
    )
    detail_specs = [
        states_spec if detail.name == states_spec.name else detail
        for detail in lookups.DETAILS
    ]
    recheck_requests = partial(_recheck_unresolved_requests, detail_specs, source)
    unresolved_requests = UnresolvedReport(
        "missing_details", _REQUEST_REPORT_SCHEMA, recheck_requests
    )
    incomplete_blocks = UnresolvedReport(
        "short_blocks",
        _BLOCK_REPORT_SCHEMA,
        partial(_recheck_incomplete_blocks, source),
    )
    heights = HBAR_BLOCKS.read(spark, source).select("number")
    output_dir = output_folder(spark, output, HEDERA.slug)
    run = IngestRun(
        HEDERA,
        heights,
        output_dir,
        [unresolved_requests, incomplete_blocks],
        first,
        last,
        skip_done,
    )

    def store_detail(detail: DetailSpec) -> LookupResult:
        landed = detail.landed_for(spark, source, run.ranges, time_spans)
        lookup = detail.serve(detail.requests(transactions), landed)
        return lookup._replace(
            found=run.store(detail.name, lookup.found, detail.order, consensus_splits)
        )

    with run.writing():
        blocks = run.restrict(HBAR_BLOCKS.read(spark, source, run.ranges), "number")
        blocks = materialize(build_block_table(blocks))
        extents = collect_block_extents(blocks)
        time_spans = merge_extents(extents, HEDERA)
        boundaries = compute_split_points(
            extents, spark.sparkContext.defaultParallelism, _to_nanos
        )
        consensus_splits = SplitPoints(col("consensus_ns"), boundaries)
        block_splits = SplitPoints(consensus_nanos("timestamp_from"), boundaries)
        transactions = HBAR_TRANSACTIONS.read(spark, source, run.ranges)
        transactions = materialize(
            build_transaction_table(transactions, blocks, time_spans)
        )
        *lookup_results, stored_blocks, stored_transactions, _ = run_concurrently(
            spark,
            *(partial(store_detail, detail) for detail in detail_specs),
            partial(run.store, "blocks", blocks, BLOCK_ORDER, block_splits),
            partial(
                run.store,
                "transactions",
                transactions,
                CONSENSUS_ORDER,
                consensus_splits,
            ),
            partial(
                run.report, incomplete_blocks.report, short_blocks(blocks, transactions)
            ),
        )
        lookups_by_detail = dict(zip(detail_specs, lookup_results, strict=True))
        missing_details = union_by_name(
            detail.missing(lookup.unserved, "transaction_id", RANGE)
            for detail, lookup in lookups_by_detail.items()
            if lookup.unserved is not None
        )
        run.report(unresolved_requests.report, missing_details, strict)

    tables = {
        "blocks": (stored_blocks, "timestamp_from"),
        "transactions": (stored_transactions, "consensus_timestamp"),
    }
    for detail, lookup in lookups_by_detail.items():
        tables[detail.name] = (lookup.found, "consensus_timestamp")
    return run.inventory(tables, "timestamp")


def _to_nanos(consensus_time: str) -> int:
    return int(Decimal(consensus_time) * NANOS_PER_SECOND)


def _recheck_incomplete_blocks(source: str, reported: DataFrame) -> DataFrame:
    landed = HBAR_TRANSACTIONS.read(
        reported.sparkSession, source, collect_partition_values(reported)
    )
    still_incomplete = short_blocks(reported, build_transaction_table(landed, reported))
    return still_incomplete.join(reported, ["number", "transactions"], "left_semi")


def _recheck_unresolved_requests(
    details: Sequence[DetailSpec], source: str, reported: DataFrame
) -> DataFrame:
    spark = reported.sparkSession
    ranges = collect_partition_values(reported)
    time_spans = merge_extents(
        collect_extents(reported, "consensus_timestamp", "consensus_timestamp"), HEDERA
    )

    def retry_lookup(detail: DetailSpec) -> DataFrame:
        requests = with_consensus_ns(
            reported.filter(col("target") == detail.name).drop("target")
        )
        landed = detail.landed_for(spark, source, ranges, time_spans)
        unresolved = detail.serve(requests, landed).unserved
        return (requests.limit(0) if unresolved is None else unresolved).select(RANGE)

    targets = collect_partition_values(reported, "target")
    tasks = (
        partial(retry_lookup, detail) for detail in details if detail.name in targets
    )
    return union_by_name(run_concurrently(spark, *tasks))
