"""Fetch from a REST provider on the executors and log the responses for downstream steps.

A request is a row with a ``url`` (path and query), a ``kind``, the ``range_start`` it belongs to,
and a nullable ``bound`` at which pagination stops.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace
from typing import Any, Self

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    current_timestamp,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import ledgermill
from ledgermill import files
from ledgermill.functions.columns import zero_if_null
from ledgermill.operators.keys import deduplicate_by_key
from ledgermill.sinks.tables import append_writer, empty_table
from ledgermill.sources.client import Client, SendFn
from ledgermill.sources.landed import API_RESPONSES
from ledgermill.sources.paging import ENVELOPES
from ledgermill.sources.responses import (
    PagedScan,
    is_valid_response,
    filter_by_request_paths,
)
from ledgermill.workspace import materialize, scratch_scope

# Serialize the client code with the task closure, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(ledgermill)

# ``try_no`` restarts at 1 for each fetch. The log's ``attempt`` keeps incrementing across fetches.
_TRY_SCHEMA = """
    url string, try_no int, kind string, status int, body string, fetched_at timestamp_ltz,
    range_start bigint, answered boolean
"""
_LOG_TABLE = replace(API_RESPONSES, schema=f"{_TRY_SCHEMA}, attempt int")

# Target commit interval at the configured request rate. Bounds the work lost to an interruption.
_SECONDS_PER_COMMIT = 600
_MAX_REQUESTS_PER_COMMIT = 1_000_000

# Sentinel ``range_start`` for requests that don't belong to a range.
_NO_RANGE = -1


def request_columns(
    kind: Column,
    url: Column,
    range_start: Column | int = _NO_RANGE,
    bound: Column | None = None,
) -> list[Column]:
    """Return the column expressions of a request row, for use in ``select``."""
    return [
        url.alias("url"),
        kind.alias("kind"),
        lit(range_start).cast("bigint").alias("range_start"),
        lit(bound).cast("bigint").alias("bound"),
    ]


class Transport:
    """Sends requests to a provider over HTTP, or through a custom ``send`` function."""

    def __init__(self, send: SendFn | None = None):
        self._send = send

    def commits(self, provider: "Provider", n_requests: int) -> int:
        """Return the number of commits needed for ``n_requests`` requests."""
        request_budget = (
            provider.concurrency * _SECONDS_PER_COMMIT / max(provider.pause, 1e-6)
        )
        batch_size = provider.requests_per_commit or int(
            min(max(request_budget, 1), _MAX_REQUESTS_PER_COMMIT)
        )
        return -(-n_requests // batch_size)

    def fetch(
        self, provider: "Provider", requests: DataFrame, kinds: Collection[str] | None
    ) -> DataFrame:
        """Return one row per attempt. Concurrency slots are assigned to tasks round-robin."""
        concurrency = provider.concurrency
        n_tasks = min(
            concurrency, requests.sparkSession.sparkContext.defaultParallelism
        )
        schema = StructType.fromDDL(_TRY_SCHEMA)
        base_url = provider.address.rstrip("/")
        pause = provider.pause
        max_attempts = provider.attempts
        client = Client(
            base_url, self._send, 1, pause, max_attempts, to_arrow_schema(schema)
        )

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            assigned_slots = range(
                TaskContext.get().partitionId() % n_tasks, concurrency, n_tasks
            )
            return replace(client, lanes=len(assigned_slots))(batches)

        partition_id = (pmod(xxhash64("url"), concurrency) % n_tasks).cast("int")
        requests = requests.withColumn("follow_links", col("kind").isin(_paged(kinds)))
        attempts = requests.repartitionById(n_tasks, partition_id).mapInArrow(
            fetch_partition, schema
        )
        return (
            _deduplicate_page_attempts(materialize(attempts))
            if _paged(kinds)
            else attempts
        )


def _paged(kinds: Collection[str] | None) -> list[str]:
    return [kind for kind in kinds or () if kind in ENVELOPES]


def _deduplicate_page_attempts(attempts: DataFrame) -> DataFrame:
    """Deduplicate attempts from overlapping scans and drop any after a page's first success."""
    attempts = deduplicate_by_key(attempts, ["url", "try_no"], prefer=desc("answered"))
    first_success = F.min(when(col("answered"), col("try_no"))).over(
        Window.partitionBy("url")
    )
    attempts = attempts.withColumn(
        "needed", coalesce(col("try_no") <= first_success, lit(True))
    )
    return attempts.where("needed").drop("needed")


class ReplayTransport(Transport):
    """Replays recorded attempt n for a URL's nth request. Unrecorded attempts count as failures.

    Replay needs no rate limiting, so attempts are looked up by joining to the recorded responses.
    """

    def __init__(self, recorded: DataFrame):
        super().__init__()
        self.recorded = recorded

    def commits(self, provider: "Provider", n_requests: int) -> int:
        return min(n_requests, 1)

    def fetch(
        self, provider: "Provider", requests: DataFrame, kinds: Collection[str] | None
    ) -> DataFrame:
        recorded = self.recorded.where(col("attempt").between(1, provider.attempts))
        if kinds is not None:
            recorded = recorded.where(col("kind").isin(list(kinds)))
        all_requests = requests.drop("bound")
        if paged_kinds := _paged(kinds):
            scan = PagedScan(
                requests.where(col("kind").isin(paged_kinds)), recorded, paged_kinds
            )
            all_requests = all_requests.unionByName(
                scan.visited().select(*all_requests.columns)
            )
        return _replay_attempts(
            deduplicate_by_key(all_requests, ["url"], "range_start"),
            recorded,
            provider.attempts,
        )


def _replay_attempts(
    requests: DataFrame, recorded: DataFrame, max_attempts: int
) -> DataFrame:
    """Replay each URL's attempts up to its first success, in one pass over ``recorded``.

    Each recorded attempt expands into its own row plus a failed row for every unrecorded attempt
    immediately before it. The last recorded attempt also fills in those after it.
    """
    attempt_window = Window.partitionBy("url").orderBy("attempt")
    responses = recorded.select("url", "attempt", "status", "body").withColumns(
        {
            "answering": F.min(when(is_valid_response(), col("attempt"))).over(
                attempt_window
            ),
            "previous": lag("attempt").over(attempt_window),
            "following": lead("attempt").over(attempt_window),
        }
    )
    first_attempt = least(zero_if_null("previous") + 1, "attempt")
    last_attempt = when(col("following").isNull(), max_attempts).otherwise(
        col("attempt")
    )
    is_recorded = col("try_no") == col("attempt")
    return (
        requests.join(responses, "url", "left")
        .withColumn("try_no", explode(sequence(first_attempt, last_attempt)))
        .where(col("try_no") <= coalesce("answering", lit(max_attempts)))
        .withColumns(
            {name: when(is_recorded, col(name)) for name in ("status", "body")}
        )
        .withColumn("fetched_at", current_timestamp())
        .withColumn("answered", col("try_no").eqNullSafe(col("answering")))
        .select(*StructType.fromDDL(_TRY_SCHEMA).names)
    )


@dataclass(frozen=True)
class Provider:
    """Endpoint, rate limit and retry settings for a REST provider.

    ``concurrency`` is the cluster-wide number of in-flight requests. Each waits ``pause`` seconds
    before it is sent, capping the rate at ``concurrency / pause`` requests per second. Responses
    are committed every ``requests_per_commit`` requests, by default about every ten minutes.
    """

    address: str = ""
    concurrency: int = 1
    pause: float = 1.0
    attempts: int = 5
    requests_per_commit: int | None = None
    transport: Transport = Transport()

    def __post_init__(self) -> None:
        if self.concurrency < 1 or self.attempts < 1 or self.pause < 0:
            raise ValueError(
                "Concurrency and attempts must be 1 or more, and the pause 0 or more."
            )

    @classmethod
    def replaying(cls, recorded: DataFrame) -> Self:
        """Create a provider that replays recorded responses."""
        return cls(transport=ReplayTransport(recorded))

    def with_settings(self, **settings: Any) -> Self:
        """Return a copy with the given settings applied, ignoring ``None`` values."""
        overrides = {
            name: value for name, value in settings.items() if value is not None
        }
        return replace(self, **overrides)

    def fetch(
        self, requests: DataFrame, kinds: Collection[str] | None = None
    ) -> DataFrame:
        """Return one row per attempt. Any action may resend the requests, so write the result once.

        ``kinds`` lists the kinds in ``requests``, and next-page links are followed for the
        paginated ones. If it is omitted, every URL is fetched as a single document.
        """
        return self.transport.fetch(self, requests, kinds)


class ResponseLog:
    """The append-only ``api_responses`` table of a landing folder, partitioned by range."""

    def __init__(self, spark: SparkSession, landing: str):
        self._spark, self._landing = spark, landing

    def read(
        self,
        kinds: Collection[str] | None = None,
        ranges: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the logged attempts, optionally filtered by kind and range."""
        if not files.exists(self._spark, _LOG_TABLE.path(self._landing)):
            return empty_table(self._spark, _LOG_TABLE.schema)
        attempts = _LOG_TABLE.read(self._spark, self._landing, ranges)
        if ranges is not None:
            attempts = attempts.where(col("range_start").isin(list(map(int, ranges))))
        return (
            attempts if kinds is None else attempts.where(col("kind").isin(list(kinds)))
        )

    def land(
        self,
        requests: DataFrame,
        provider: Provider,
        kinds: Collection[str] | None = None,
        ranges: Collection[str] | None = None,
    ) -> None:
        """Fetch and log requests that haven't succeeded yet, resuming scans at their missing page.

        See ``Provider.fetch`` for ``kinds``. If ``ranges`` is given, only those ranges are checked
        for earlier successful responses.
        """
        with scratch_scope(self._spark):
            requests = deduplicate_by_key(
                requests.dropna(subset="url"), ["url", "bound"], "range_start"
            )
            pending = materialize(requests)
            history = self.read(kinds, ranges)
            logged_attempts = filter_by_request_paths(history, pending)
            is_rerun = not history.isEmpty() and not logged_attempts.isEmpty()
            if is_rerun:
                pending = materialize(
                    _find_pending_requests(pending, logged_attempts, _paged(kinds))
                )
            n_commits = provider.transport.commits(provider, pending.count())
            for commit_index in range(n_commits):
                with scratch_scope(self._spark):
                    batch = pending.where(
                        pmod(F.hash("url"), n_commits) == commit_index
                    )
                    attempts = provider.fetch(batch, kinds).withColumn(
                        "attempt", col("try_no")
                    )
                    if is_rerun or (commit_index and _paged(kinds)):
                        attempts = _number_new_attempts(
                            materialize(attempts), self.read(kinds, ranges)
                        )
                    writer = append_writer(
                        attempts.withColumn(_LOG_TABLE.partition, col("range_start"))
                    )
                    writer.parquet(
                        _LOG_TABLE.path(self._landing), partitionBy=_LOG_TABLE.partition
                    )


def _number_new_attempts(attempts: DataFrame, logged_attempts: DataFrame) -> DataFrame:
    """Continue each URL's attempt numbering from the log, dropping URLs that already succeeded."""
    history = logged_attempts.join(attempts, "url", "left_semi").groupBy("url")
    history = history.agg(
        F.max("attempt").alias("earlier"), count_if("answered").alias("answers")
    )
    return (
        attempts.join(history, "url", "left")
        .where(zero_if_null("answers") == 0)
        .withColumn("attempt", zero_if_null("earlier") + col("try_no"))
        .select(*attempts.columns)
    )


def _find_pending_requests(
    requests: DataFrame, logged_attempts: DataFrame, paged_kinds: list[str]
) -> DataFrame:
    """Return requests for documents with no valid response and incomplete scans' missing pages."""
    is_paged = col("kind").isin(paged_kinds)
    pending_documents = requests.where(~is_paged).join(
        logged_attempts.where("answered"), "url", "left_anti"
    )
    if not paged_kinds:
        return pending_documents
    missing_pages = PagedScan(
        requests.where(is_paged), logged_attempts, paged_kinds
    ).broken()
    return pending_documents.unionByName(
        missing_pages.select(*pending_documents.columns).distinct()
    )


def outcomes(attempts: DataFrame) -> DataFrame:
    """Summarize each URL's latest fetch as ``succeeded``, ``attempts`` and ``status``.

    The result also includes the last ``attempt`` number. Response bodies are not read.
    """
    last_attempt = F.max(
        struct("attempt", "answered", "try_no", "status", "range_start")
    ).alias("last")
    latest = (
        attempts.groupBy("url", "kind")
        .agg(last_attempt)
        .select("url", "kind", "last.*")
    )
    return latest.withColumnsRenamed({"answered": "succeeded", "try_no": "attempts"})
