"""Fetch Hedera or Stellar height ranges from a provider into a landing folder.

Every request attempt is written to the folder's response log before further processing. Landed
tables are decoded from that log, and the rows from each stage generate the requests for the next.
The folder can then be used as the ``source`` of any other job.
"""

from collections.abc import Collection, Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get_json_object,
    greatest,
    least,
    lit,
    sequence,
    substring_index,
    when,
)

from ledgermill.chains import HEDERA, STELLAR, Chain
from ledgermill.functions.columns import ColumnOrName, as_column, zero_if_null
from ledgermill.functions.tokens import token_to_ledger_sequence
from ledgermill.operators.keys import deduplicate_by_key
from ledgermill.operators.nested import union_by_name
from ledgermill.plans.hedera import lookups
from ledgermill.plans.stellar import tables as stellar
from ledgermill.plans.storage.heights import height_ranges
from ledgermill.plans.storage.maintenance import RANGES_PER_COMMIT
from ledgermill.sinks.manifest import Manifest, iter_range_batches
from ledgermill.sinks.ranges import RANGE, append_missing, collect_partition_values
from ledgermill.sinks.reports import write_report
from ledgermill.sinks.tables import write_table
from ledgermill.sources import decode
from ledgermill.sources.endpoints import ENDPOINTS, SHARED_KINDS, url_for
from ledgermill.sources.landed import PROVIDER_RESPONSES
from ledgermill.sources.paging import ENVELOPES
from ledgermill.sources.responses import PagedScan, filter_by_request_paths, parse_pages
from ledgermill.sources.rest import (
    Provider,
    ReplayTransport,
    ResponseLog,
    Transport,
    outcomes,
    request_columns,
)
from ledgermill.workspace import (
    materialize,
    output_folder,
    run_concurrently,
    scratch_scope,
)

# Public provider rate limits are 100 requests per second for Hedera and 3,600 per hour for Stellar.
DEFAULT_CONCURRENCY = {HEDERA: 100, STELLAR: 1}

# Request kind for the chain head, and the JSON path to the height in its response.
_HEAD_ENDPOINTS = {
    HEDERA: ("block_head", "$.blocks[0].number"),
    STELLAR: ("ledger_head", "$._embedded.records[0].sequence"),
}
_SINGLE_HEIGHT_ENDPOINTS = {HEDERA: "block", STELLAR: "ledger"}

_TOKEN_AND_CONTRACT_LOOKUPS = (
    lookups.TOKENS,
    lookups.CONTRACTS,
    lookups.CONTRACT_STATES,
    lookups.CONTRACT_RESULTS,
    lookups.CONTRACT_ACTIONS,
)

# Columns needed to build the requests for transaction details and ledger contents.
_TRANSACTION_ROUTING_COLUMNS = (
    "consensus_timestamp",
    "transaction_id",
    "entity_id",
    "name",
    "result",
)
_LEDGER_ROUTING_COLUMNS = (
    "sequence",
    "token",
    "successful_transaction_count",
    "failed_transaction_count",
    "operation_count",
    "tx_set_operation_count",
)


class _LandingPartitions:
    """Reads and writes the landing folder partitions for a set of height ranges."""

    def __init__(self, ranges: DataFrame, provider: Provider, folder: str):
        self._provider, self._folder = provider, folder
        self._ranges = collect_partition_values(ranges)
        self._log = ResponseLog(ranges.sparkSession, folder)

    def fetch(self, requests: Mapping[str, DataFrame]) -> None:
        """Send requests of several kinds under one shared rate limit and log the responses."""
        ranges = self._ranges if SHARED_KINDS.isdisjoint(requests) else None
        requests_df = union_by_name(requests.values()).drop("heights")
        self._log.land(requests_df, self._provider, list(requests), ranges)

    def answers(self, *decoders: decode.Decoder) -> DataFrame:
        """Return the successful responses that ``decoders`` read in these ranges, from any run."""
        kinds = [kind for decoder in decoders for kind in decoder.kinds]
        return self._log.read(kinds, self._ranges).filter("answered")

    def rows(
        self, decoder: decode.Decoder, responses: DataFrame | None = None
    ) -> DataFrame:
        """Decode ``responses`` (read from the log by default) into rows with their request kind."""
        responses = self.answers(decoder) if responses is None else responses
        records = union_by_name(
            _select_records(responses, kind) for kind in decoder.kinds
        )
        if "fetched_for" in decoder.key:
            records = records.withColumn("fetched_for", col(RANGE))
        return decoder.decode(records)

    def store(self, decoder: decode.Decoder, df: DataFrame | None = None) -> None:
        """Append new rows to a landed table, which is append-only to support streaming reads."""
        df = (self.rows(decoder) if df is None else df).drop("kind")
        df = deduplicate_by_key(df.dropna(subset=decoder.key), [*decoder.key, RANGE])
        append_missing(df, decoder.table.path(self._folder), decoder.key, self._ranges)

    def store_heights(
        self,
        decoder: decode.Decoder,
        df: DataFrame,
        content_requests: Mapping[str, DataFrame],
        failures: DataFrame,
    ) -> None:
        """Append blocks or ledgers, skipping the ``heights`` of any incomplete content scan.

        Call this last: ingestion assumes that the contents of a landed height have also landed.
        """
        if not failures.filter(col("kind").isin(list(content_requests))).isEmpty():
            start_requests = union_by_name(content_requests.values()).dropna(
                subset=["url", "heights"]
            )
            incomplete_scans = PagedScan(
                start_requests,
                self._log.read(content_requests, self._ranges),
                content_requests,
            ).broken()
            incomplete_heights = incomplete_scans.select(
                explode("heights").alias(*decoder.key)
            )
            df = df.join(incomplete_heights, list(decoder.key), "left_anti")
        self.store(decoder, df)

    def failures(self, kinds: Collection[str]) -> DataFrame:
        """Return the URLs of ``kinds`` that were requested for these ranges and never succeeded."""
        return materialize(_get_failed_requests(self._log.read(kinds, self._ranges)))

    def unanswered(self, requests: Mapping[str, DataFrame]) -> DataFrame:
        """Return the requests with a missing page, regardless of the range it was logged under."""
        requests_df = union_by_name(requests.values())
        return filter_by_request_paths(
            requests_df,
            _get_failed_requests(
                filter_by_request_paths(self._log.read(requests), requests_df)
            ),
        )


def _get_failed_requests(attempts: DataFrame) -> DataFrame:
    return outcomes(attempts).filter(~col("succeeded"))


def _select_records(responses: DataFrame, kind: str) -> DataFrame:
    if kind in ENVELOPES:
        return parse_pages(responses, [kind]).select(
            RANGE, "kind", explode("records").alias("record")
        )
    return responses.filter(col("kind") == kind).select(
        RANGE, "kind", col("body").alias("record")
    )


def _requests(
    kind: str,
    df: DataFrame,
    *url_params: ColumnOrName,
    bound: Column | None = None,
    heights: tuple[ColumnOrName, ColumnOrName] | None = None,
) -> dict[str, DataFrame]:
    """Build one request per row. ``heights`` gives the first and last height a request covers."""
    columns = request_columns(lit(kind), url_for(kind, *url_params), col(RANGE), bound)
    if heights:
        columns.append(sequence(*map(as_column, heights)).alias("heights"))
    return {kind: df.select(columns)}


def fetch_hedera(spans: DataFrame, provider: Provider, folder: str) -> DataFrame:
    """Fetch Hedera blocks, their transactions and the transaction details.

    Each span has a ``range_start``, plus a ``first_height`` and ``last_height`` within that range.
    Returns the ``range_start`` of each request that still has no successful response.
    """
    landing = _LandingPartitions(spans, provider, folder)
    heights = spans.withColumn(
        "number", explode(sequence("first_height", "last_height"))
    )
    landing.fetch(_requests("block", heights, "number"))
    blocks = materialize(landing.rows(decode.BLOCKS))

    time_bounds = ("timestamp.from", "timestamp.to")
    height_bounds = ("number", "number")
    content_requests = _requests(
        "block_transactions", blocks, *time_bounds, heights=height_bounds
    )
    landing.fetch(content_requests)
    transactions = materialize(landing.rows(decode.BLOCK_TRANSACTIONS))

    # Five of the seven lookups apply to only a subset of transactions, so filter that subset once.
    needs_lookup = reduce(
        or_, (detail.is_requested() for detail in _TOKEN_AND_CONTRACT_LOOKUPS)
    )
    lookup_txns = materialize(
        transactions.filter(needs_lookup).select(RANGE, *_TRANSACTION_ROUTING_COLUMNS)
    )
    key_col = "request_key"
    time_col = "consensus_timestamp"
    txn_id_requests = _requests(
        "actions", lookups.CONTRACT_ACTIONS.requests(lookup_txns), key_col
    )
    txn_id_requests |= _requests(
        "stateproof", lookups.STATE_PROOFS.requests(transactions), key_col
    )
    landing.fetch(
        _requests("message", lookups.MESSAGES.requests(transactions), key_col)
        | _requests("token", lookups.TOKENS.requests(lookup_txns), key_col, time_col)
        | _requests(
            "contract", lookups.CONTRACTS.requests(lookup_txns), key_col, time_col
        )
        | _requests(
            "state", lookups.CONTRACT_STATES.requests(lookup_txns), key_col, time_col
        )
        | _requests(
            "result", lookups.CONTRACT_RESULTS.requests(lookup_txns), key_col, time_col
        )
        | txn_id_requests
    )

    # These responses share log files with all state proofs and messages, so scan the log only once.
    document_decoders = (decode.TOKENS, decode.CONTRACTS, decode.RESULTS)
    responses = materialize(
        landing.answers(*document_decoders).select(RANGE, "kind", "body")
    )
    run_concurrently(
        spans.sparkSession,
        partial(landing.store, decode.BLOCK_TRANSACTIONS, transactions),
        *(
            partial(landing.store, d, landing.rows(d, responses))
            for d in document_decoders
        ),
    )
    failures = landing.failures(ENDPOINTS[HEDERA].keys() - SHARED_KINDS)
    landing.store_heights(decode.BLOCKS, blocks, content_requests, failures)
    return union_by_name(
        df.select(RANGE) for df in (failures, landing.unanswered(txn_id_requests))
    )


def fetch_stellar(spans: DataFrame, provider: Provider, folder: str) -> DataFrame:
    """Fetch ledgers with their transactions, operations, effects and trades; see ``fetch_hedera``.

    Contents are requested only after ledger pagination reaches the end of the span. They are
    requested for every non-empty ledger, which satisfies both ingestion rules.
    """
    landing = _LandingPartitions(spans, provider, folder)
    # Paging tokens cannot be reliably derived from heights, so fetch the first ledger's token.
    landing.fetch(_requests("ledger", spans, "first_height"))
    cursors = spans.join(
        landing.rows(decode.LEDGERS).filter(col("kind") == "ledger"), RANGE
    )
    landing.fetch(
        _requests("ledgers", cursors, "paging_token", bound=col("last_height"))
    )

    decoded_ledgers = landing.rows(decode.LEDGERS)
    reached_end = (col("kind") == "ledgers") & (col("sequence") >= col("last_height"))
    range_ledgers = decoded_ledgers.filter(
        STELLAR.range_start("sequence") == col(RANGE)
    )
    range_ledgers = range_ledgers.join(
        decoded_ledgers.join(spans, RANGE).filter(reached_end), RANGE, "left_semi"
    )
    deduplicated = materialize(deduplicate_by_key(range_ledgers, ["sequence"]))
    ledgers = materialize(
        stellar.build_ledger_table(deduplicated).select(RANGE, *_LEDGER_ROUTING_COLUMNS)
    )
    report_name = (
        f"stride_violations/from={min(map(int, collect_partition_values(spans)))}"
    )
    write_report(
        stellar.stride_violations(ledgers), _progress(folder, STELLAR), report_name
    )

    with_transactions = ledgers.filter(stellar.has_transactions(corrected=True))
    with_operations = ledgers.filter(stellar.has_operations(corrected=True))
    with_effects = ledgers.filter(stellar.has_operations(corrected=False))
    segments = stellar.build_cursor_segments(stellar.compute_token_bounds(ledgers))
    ledger_heights = ("sequence", "sequence")
    end_token = col("token_through")
    trade_heights = _clamp_ledger_to_range(
        col("token_after") + 1
    ), _clamp_ledger_to_range(end_token)
    content_requests = (
        _requests("transactions", with_transactions, "sequence", heights=ledger_heights)
        | _requests("operations", with_operations, "sequence", heights=ledger_heights)
        | _requests(
            "trades", segments, "token_after", bound=end_token, heights=trade_heights
        )
    )
    landing.fetch(content_requests | _requests("effects", with_effects, "sequence"))
    content_decoders = (decode.LEDGER_TRANSACTIONS, decode.OPERATIONS, decode.TRADES)
    run_concurrently(
        spans.sparkSession,
        *(partial(landing.store, decoder) for decoder in content_decoders),
    )
    failures = landing.failures(ENDPOINTS[STELLAR])
    landing.store_heights(decode.LEDGERS, deduplicated, content_requests, failures)
    return failures.select(RANGE)


def _clamp_ledger_to_range(token: Column) -> Column:
    return least(
        greatest(token_to_ledger_sequence(token), RANGE), STELLAR.range_end(RANGE)
    )


def _progress(folder: str, chain: Chain) -> str:
    return f"{folder}/fetched/{chain.slug}"


def _due_height_spans(
    head: DataFrame,
    chain: Chain,
    provider: Provider,
    first: int | None,
    last: int | None,
) -> DataFrame:
    """Return the spans below the chain head. In a replay, each starts at its lowest recorded height."""
    height = get_json_object("body", _HEAD_ENDPOINTS[chain][1]).try_cast("bigint")
    head_height = head.filter("answered").agg(F.max(height)).first()[0] or 0
    spans = height_ranges(head.sparkSession, chain, head_height, first, last)
    if not isinstance(provider.transport, ReplayTransport):
        return spans
    recorded = provider.transport.recorded.filter(
        col("kind") == _SINGLE_HEIGHT_ENDPOINTS[chain]
    )
    height = substring_index("url", "/", -1).try_cast("bigint")
    min_heights = recorded.groupBy(chain.range_start(height).alias(RANGE)).agg(
        F.min(height)
    )
    return spans.drop("first_height").join(
        min_heights.toDF(RANGE, "first_height"), RANGE
    )


def _with_record_counts(attempts: DataFrame, chain: Chain) -> DataFrame:
    """Return each URL's outcome and record count: page length, 1 for a document, null on failure."""
    pages = parse_pages(
        attempts.filter("answered"), sorted(ENDPOINTS[chain].keys() & ENVELOPES)
    )
    counts = pages.select("url", zero_if_null("record_count").alias("record_count"))
    record_count = when(col("succeeded"), coalesce("record_count", lit(1)))
    outcomes_with_counts = outcomes(attempts).join(counts, "url", "left")
    return outcomes_with_counts.select(
        "url", "kind", "succeeded", "attempts", record_count.alias("record_count")
    )


def fetch_chain(
    spark: SparkSession,
    source: str,
    *,
    network: str,
    address: str,
    first: int | None = None,
    last: int | None = None,
    concurrency: int | None = None,
    pause: float | None = None,
    transport: Transport | None = None,
    ranges_per_step: int = 1,
    strict: bool = False,
) -> DataFrame:
    """Fetch the due ranges of ``hedera`` or ``stellar`` from a provider into ``source``.

    Returns the outcome of the chain head request and of each URL in the due ranges. A range is
    marked complete once all its requests succeed. Later runs skip completed ranges and retry only
    the failed requests in the others. Failures are reported and, if ``strict`` is set, fail the
    run. If the chain head request fails, no ranges are fetched.
    """
    fetchers = {
        HEDERA.slug: (HEDERA, fetch_hedera),
        STELLAR.slug: (STELLAR, fetch_stellar),
    }
    if network not in fetchers:
        raise ValueError(
            f"The network must be one of {', '.join(fetchers)}, not {network!r}."
        )
    chain, fetch = fetchers[network]
    provider = Provider(address, DEFAULT_CONCURRENCY[chain])
    provider = provider.with_settings(
        concurrency=concurrency, pause=pause, transport=transport
    )
    progress_path = _progress(source, chain)
    head_kind = _HEAD_ENDPOINTS[chain][0]
    manifest = Manifest(spark, progress_path)

    # The chain head goes stale, so store it outside the log, where successful responses are final.
    head = provider.fetch(
        spark.range(1).select(request_columns(lit(head_kind), url_for(head_kind)))
    )
    head = write_table(
        head.withColumn("attempt", col("try_no")), f"{progress_path}/head"
    )
    due_spans = materialize(_due_height_spans(head, chain, provider, first, last))
    for batch in iter_range_batches(
        materialize(manifest.unfinished(due_spans)), ranges_per_step
    ):
        with scratch_scope(spark):
            manifest.finish(
                batch.join(fetch(batch, provider, source), RANGE, "left_anti")
            )

    attempts = (
        ResponseLog(spark, source)
        .read(ENDPOINTS[chain])
        .join(due_spans, RANGE, "left_semi")
    )
    attempts = attempts.unionByName(head)
    write_report(_get_failed_requests(attempts), progress_path, "failed_urls", strict)
    return _with_record_counts(attempts, chain)


def live_api_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    networks: tuple[str, ...] = (HEDERA.slug, STELLAR.slug),
    first: int | None = None,
    last: int | None = None,
    address: str | None = None,
    concurrency: int | None = None,
    pause: float | None = None,
    transport: Transport | None = None,
    strict: bool = False,
) -> DataFrame:
    """Fetch chains concurrently, each into a source folder ``landed_<network>`` under ``output``.

    Runs ``fetch_chain`` for each of the ``networks``. If neither ``address`` nor ``transport`` is
    given, replays the responses recorded in the source's ``provider_responses`` table.
    """
    is_replay = not address and not transport
    fetch = partial(
        fetch_chain,
        spark,
        address=address or "",
        first=first,
        last=last,
        concurrency=concurrency,
        pause=pause,
        transport=(
            ReplayTransport(PROVIDER_RESPONSES.read(spark, source))
            if is_replay
            else transport
        ),
        ranges_per_step=RANGES_PER_COMMIT if is_replay else 1,
        strict=strict,
    )
    fetch_tasks = [
        partial(
            fetch, output_folder(spark, output, f"landed_{network}"), network=network
        )
        for network in networks
    ]
    return union_by_name(run_concurrently(spark, *fetch_tasks))
