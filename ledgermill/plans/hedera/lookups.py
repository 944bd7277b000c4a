"""Request filters and lookup logic for the seven detail tables.

A request has its transaction's ``consensus_timestamp``, ``consensus_ns`` and ``transaction_id``,
its ``range_start`` if known, and the ``request_key`` to look up. The timestamp embedded in a
transaction id is the signing time, so it is never used in place of the consensus time.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    from_json,
    lit,
    map_entries,
    max_by,
    sort_array,
    when,
)
from pyspark.sql.types import StructType

from ledgermill.functions.columns import with_pushdown_barrier
from ledgermill.functions.times import consensus_nanos
from ledgermill.operators.keys import skew_safe_join, deduplicate_by_key
from ledgermill.operators.temporal import snapshot_as_of, state_as_of
from ledgermill.plans.hedera import names
from ledgermill.plans.hedera.blocks import CONSENSUS_ORDER, with_consensus_ns
from ledgermill.plans.hedera.executions import extract_storage_writes
from ledgermill.plans.storage.bounds import Span, in_spans
from ledgermill.sinks.ranges import RANGE
from ledgermill.sources import landed
from ledgermill.sources.endpoints import url_for
from ledgermill.sources.responses import PagedScan, is_valid_response
from ledgermill.workspace import materialize

MESSAGE_BODY_SCHEMA = """
    consensus_timestamp string, topic_id string, sequence_number bigint, payer_account_id string,
    message string, running_hash string, running_hash_version bigint,
    chunk_info struct<number: bigint, total: bigint, initial_transaction_id: string>
"""

_ACTION_SCHEMA = """
    timestamp string, index bigint, call_depth bigint, call_type string,
    call_operation_type string, caller string, caller_type string, recipient string,
    recipient_type string, `from` string, `to` string, gas bigint, gas_used bigint, value bigint,
    input string, result_data string, result_data_type string
"""

_SLOT_SCHEMA = "address string, slot string, value string, timestamp string"

_STATE_PROOF_BODY_SCHEMA = """
    version bigint, address_books array<string>, signature_files map<string, string>,
    record_file struct<
        head: string, start_running_hash_object: string, end_running_hash_object: string,
        record_stream_object: string, hashes_before: array<string>, hashes_after: array<string>,
        block_number: string>
"""


class LookupResult(NamedTuple):
    """The rows of a detail table and its unresolved requests, each with a ``reason``.

    ``unserved`` is ``None`` for details where a request with no match is not an error.
    """

    found: DataFrame
    unserved: DataFrame | None


def select_lookup_transactions(transactions: DataFrame) -> DataFrame:
    """Return successful transactions with only the columns needed to build detail requests."""
    successful = transactions.filter(col("result") == names.SUCCESS)
    return successful.select(
        "consensus_timestamp", "transaction_id", "entity_id", "name", "result"
    )


def messages(requests: DataFrame, responses: DataFrame) -> LookupResult:
    """Look up the topic message for each submit transaction."""
    return _lookup_documents(requests, responses, "message", MESSAGE_BODY_SCHEMA)


def state_proofs(requests: DataFrame, responses: DataFrame) -> LookupResult:
    """Look up the state proof for each transaction.

    Signatures are stored as a sorted array so that new nodes do not change the schema.
    """
    lookup = _lookup_documents(
        requests, responses, "stateproof", _STATE_PROOF_BODY_SCHEMA
    )
    signatures = sort_array(map_entries("signature_files"))
    signatures = signatures.cast("array<struct<node: string, signature: string>>")
    return lookup._replace(found=lookup.found.withColumn("signature_files", signatures))


def _lookup_documents(
    requests: DataFrame, responses: DataFrame, kind: str, schema: str
) -> LookupResult:
    """Join requests to API responses on URL, parsing only the requested bodies.

    ``record`` retains the raw body, including fields that are not in the schema.
    """
    url_requests = requests.withColumn("url", url_for(kind, "request_key"))
    attempts = responses.filter(col("kind") == kind).join(
        url_requests, "url", "left_semi"
    )
    candidates = attempts.select(
        "url", "body", when(is_valid_response(), col("attempt")).alias("attempt")
    )
    deduplicated = deduplicate_by_key(
        candidates, ["url"], prefer=asc_nulls_last("attempt")
    )
    joined = skew_safe_join(
        url_requests, deduplicated.withColumn("reason", lit("failed")), ["url"], "left"
    )
    joined = materialize(joined.withColumnRenamed("body", "record"))
    body_fields = (
        name
        for name in StructType.fromDDL(schema).names
        if name not in requests.columns
    )
    found = (
        joined.filter(col("attempt").isNotNull())
        .withColumn("body", from_json("record", schema))
        .select(
            *requests.drop("request_key").columns,
            *(f"body.{n}" for n in body_fields),
            "record",
        )
    )
    unresolved = joined.filter(col("attempt").isNull())
    return LookupResult(found, unresolved.fillna("not_requested", "reason"))


def tokens(requests: DataFrame, versions: DataFrame) -> LookupResult:
    """Look up the token state as of each request's consensus time."""
    return _lookup_versions_as_of(requests, versions, "token_id", "modified_timestamp")


def contracts(requests: DataFrame, versions: DataFrame) -> LookupResult:
    """Look up the contract metadata as of each request's consensus time."""
    return _lookup_versions_as_of(requests, versions, "contract_id", "timestamp_from")


def _distinct_request_keys(requests: DataFrame, key_col: str) -> DataFrame:
    return requests.select(key_col).distinct()


def _lookup_versions_as_of(
    requests: DataFrame, versions: DataFrame, key_col: str, valid_from_col: str
) -> LookupResult:
    keyed_requests = requests.withColumnRenamed("request_key", key_col)
    versions = skew_safe_join(
        versions,
        _distinct_request_keys(keyed_requests, key_col),
        [key_col],
        "left_semi",
    )
    versions = versions.withColumn("version_ns", consensus_nanos(valid_from_col))
    snapshots = snapshot_as_of(
        keyed_requests, versions, key_col, "consensus_ns", "version_ns", how="left"
    )
    snapshots = materialize(snapshots)
    has_no_version = col("version_ns").isNull()
    unresolved = snapshots.filter(has_no_version).withColumnRenamed(
        key_col, "request_key"
    )
    found = snapshots.filter(~has_no_version).drop("version_ns")
    return LookupResult(found, unresolved.withColumn("reason", lit("no_version")))


def contract_states(requests: DataFrame, results: DataFrame) -> LookupResult:
    """Look up the latest value of every slot the contract has written as of each request."""
    keyed_requests = requests.withColumnRenamed("request_key", "contract_id")
    contract_ids = _distinct_request_keys(keyed_requests, "contract_id")
    writes = (
        skew_safe_join(
            extract_storage_writes(results), contract_ids, ["contract_id"], "left_semi"
        )
        .groupBy(
            "written_ns",
            "contract_id",
            "slot",
            col("timestamp").alias("written_timestamp"),
        )
        .agg(max_by("value_written", "position").alias("value"))
    )
    states = state_as_of(
        keyed_requests,
        writes,
        by="contract_id",
        item="slot",
        at="consensus_ns",
        written_at="written_ns",
    )
    return LookupResult(states, None)


def fetched_contract_states(requests: DataFrame, responses: DataFrame) -> LookupResult:
    """Build ``contract_states`` from the provider's slot lists, which need no earlier history.

    Duplicate slots within a list are resolved by keeping the first entry.
    """
    keyed_requests = requests.withColumnRenamed("request_key", "contract_id")
    start_urls = keyed_requests.withColumn(
        "url", url_for("state", "contract_id", "consensus_timestamp")
    )
    scan = PagedScan(start_urls, responses, ["state"])
    slots = scan.records().withColumn(
        "entry", with_pushdown_barrier(from_json("record", _SLOT_SCHEMA))
    )
    found = slots.select(
        *keyed_requests.columns,
        consensus_nanos("entry.timestamp").alias("written_ns"),
        "entry.slot",
        col("entry.timestamp").alias("written_timestamp"),
        "entry.value",
        "entry.address",
        "record",
        "position",
    )
    found = deduplicate_by_key(
        found.dropna(subset="slot"), ["consensus_ns", "slot"], prefer="position"
    )
    return LookupResult(
        found.drop("position"), _find_incomplete_scans(requests, scan, "consensus_ns")
    )


def _find_incomplete_scans(
    requests: DataFrame, scan: PagedScan, join_key: str
) -> DataFrame:
    incomplete = requests.join(scan.broken(), join_key, "left_semi")
    return incomplete.withColumn("reason", lit("incomplete_scan"))


def contract_results(requests: DataFrame, results: DataFrame) -> LookupResult:
    """Look up the result matching each request's consensus time and contract id."""
    results = deduplicate_by_key(
        with_consensus_ns(results, "timestamp"), ["consensus_ns"]
    )
    joined = requests.join(results, "consensus_ns", "left")
    is_match = col("contract_id").eqNullSafe(col("request_key"))
    reason = when(col("timestamp").isNull(), "no_result").otherwise("other_contract")
    return LookupResult(
        joined.filter(is_match).drop("request_key"),
        joined.filter(~is_match).withColumn("reason", reason),
    )


def contract_actions(requests: DataFrame, responses: DataFrame) -> LookupResult:
    """Look up the call trace for each transaction id. An id with a missing page yields no rows."""
    transaction_ids = requests.drop(
        "consensus_timestamp", "consensus_ns", "request_key"
    ).distinct()
    start_urls = transaction_ids.withColumn("url", url_for("actions", "transaction_id"))
    scan = PagedScan(start_urls, responses, ["actions"])
    actions = (
        scan.records()
        .withColumn("action", from_json("record", _ACTION_SCHEMA))
        .select(*transaction_ids.columns, "position", "action.*", "record")
        .withColumnsRenamed(
            {"timestamp": "consensus_timestamp", "index": "action_index"}
        )
    )
    return LookupResult(
        with_consensus_ns(actions),
        _find_incomplete_scans(requests, scan, "transaction_id"),
    )


@dataclass(frozen=True)
class DetailSpec:
    """Specification of a detail table.

    Without ``transaction_names``, it applies to every transaction type, including unknown ones.

    ``during`` builds a filter for the source rows relevant to requests in the given time spans. A
    detail is ``range_local`` if those rows are always fetched for the request's own range.
    """

    name: str
    transaction_names: tuple[str, ...] | None
    request_key: str
    source: landed.LandedTable
    serve: Callable[[DataFrame, DataFrame], LookupResult]
    order: tuple[str, ...] = CONSENSUS_ORDER
    during: Callable[[list[Span]], Column] = lambda times: lit(bool(times))
    range_local: bool = False

    def landed_for(
        self,
        spark: SparkSession,
        source: str,
        ranges: Collection[str],
        times: list[Span],
    ) -> DataFrame:
        """Read the source rows needed by requests in the given ranges and time spans."""
        source_df = self.source.read(
            spark, source, ranges if self.range_local else None
        )
        return source_df.filter(self.during(times))

    def is_requested(self) -> Column:
        """Return a predicate matching the transactions that require this detail."""
        predicate = (col("result") == names.SUCCESS) & col(self.request_key).isNotNull()
        if self.transaction_names:
            predicate &= col("name").isin(*self.transaction_names)
        return predicate

    def requests(self, transactions: DataFrame) -> DataFrame:
        """Build one request per row of ``transactions`` that requires this detail."""
        range_cols = [RANGE] if RANGE in transactions.columns else []
        key = col(self.request_key).alias("request_key")
        eligible = transactions.filter(self.is_requested())
        return with_consensus_ns(
            eligible.select("consensus_timestamp", "transaction_id", *range_cols, key)
        )

    def serve_all(self, spark: SparkSession, source: str) -> LookupResult:
        """Resolve requests for all landed transactions, whether or not their block has landed."""
        requests = self.requests(
            landed.HBAR_TRANSACTIONS.read(spark, source)
        ).distinct()
        return self.serve(requests, self.source.read(spark, source))

    def missing(self, unresolved: DataFrame, *keep_cols: str) -> DataFrame:
        """Project unresolved requests onto the report schema shared by all details."""
        return unresolved.select(
            lit(self.name).alias("target"),
            "consensus_timestamp",
            "request_key",
            "reason",
            *keep_cols,
        )


def _upper_bound_filter(column: str) -> Callable[[list[Span]], Column]:
    return lambda times: col(column) <= max((end for _, end in times), default="")


def _message_url_filter(times: list[Span]) -> Column:
    return in_spans(
        "url", ([url_for("message", lit(bound)) for bound in span] for span in times)
    )


MESSAGES = DetailSpec(
    "messages",
    (names.SUBMIT_MESSAGE,),
    "consensus_timestamp",
    landed.API_RESPONSES,
    messages,
    during=_message_url_filter,
    range_local=True,
)
TOKENS = DetailSpec(
    "tokens",
    names.TOKEN_CHANGES,
    "entity_id",
    landed.HBAR_TOKENS,
    tokens,
    during=_upper_bound_filter("modified_timestamp"),
)
CONTRACTS = DetailSpec(
    "contracts",
    names.CONTRACT_LIFECYCLE,
    "entity_id",
    landed.HBAR_CONTRACTS,
    contracts,
    during=_upper_bound_filter("timestamp_from"),
)
CONTRACT_STATES = DetailSpec(
    "contract_states",
    (*names.CONTRACT_LIFECYCLE, names.CONTRACT_CALL),
    "entity_id",
    landed.HBAR_RESULTS,
    contract_states,
    order=(*CONSENSUS_ORDER, "slot"),
    during=_upper_bound_filter("timestamp"),
)
FETCHED_CONTRACT_STATES = DetailSpec(
    CONTRACT_STATES.name,
    CONTRACT_STATES.transaction_names,
    "entity_id",
    landed.API_RESPONSES,
    fetched_contract_states,
    order=CONTRACT_STATES.order,
    range_local=True,
)
CONTRACT_RESULTS = DetailSpec(
    "contract_results",
    names.EXECUTIONS,
    "entity_id",
    landed.HBAR_RESULTS,
    contract_results,
    during=partial(in_spans, "timestamp"),
    range_local=True,
)
CONTRACT_ACTIONS = DetailSpec(
    "contract_actions",
    names.EXECUTIONS,
    "transaction_id",
    landed.API_RESPONSES,
    contract_actions,
    order=(*CONSENSUS_ORDER, "action_index"),
)
STATE_PROOFS = DetailSpec(
    "state_proofs", None, "transaction_id", landed.API_RESPONSES, state_proofs
)

DETAILS = (
    MESSAGES,
    TOKENS,
    CONTRACTS,
    CONTRACT_STATES,
    CONTRACT_RESULTS,
    CONTRACT_ACTIONS,
    STATE_PROOFS,
)
