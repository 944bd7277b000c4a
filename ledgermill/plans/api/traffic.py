"""Jobs that process the API response log: REST lookups, paginated scans and record parsing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    from_json,
    lit,
    posexplode_outer,
    struct,
    when,
)

from ledgermill.sinks.reports import write_report
from ledgermill.sinks.tables import save_table, write_table
from ledgermill.sources.landed import API_RESPONSES
from ledgermill.sources.paging import ENVELOPES, TARGET_HEIGHT
from ledgermill.sources.responses import PagedScan, parse_pages
from ledgermill.sources.rest import (
    Provider,
    ResponseLog,
    Transport,
    outcomes,
    request_columns,
)
from ledgermill.workspace import materialize, output_folder

# The record ID field and record type field for each paginated request kind.
RECORD_LABELS = {
    "actions": ("index", "call_operation_type"),
    "effects": ("paging_token", "type"),
}

# Query parameters that mark a URL as a continuation page of a scan.
_CONTINUATION = "index=|cursor="


def rest_lookup(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    address: str | None = None,
    transport: Transport | None = None,
    pause: float | None = None,
    concurrency: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Fetch one JSON document for every URL in the source's log, with up to five attempts each.

    If ``address`` is given, requests go to that provider, at one per second by default. Otherwise
    the source's recorded responses are replayed without throttling. Attempts are logged under
    ``output``, so a rerun retries only the failed requests. Failures are reported and, if
    ``strict`` is set, fail the run.
    """
    recorded = API_RESPONSES.read(spark, source)
    base_provider = Provider(address) if address else Provider.replaying(recorded)
    provider = base_provider.with_settings(
        transport=transport, pause=pause, concurrency=concurrency
    )

    folder = output_folder(spark, output, "lookups")
    response_log = ResponseLog(spark, folder)
    response_log.land(
        recorded.select(request_columns(col("kind"), col("url"))), provider
    )
    results = write_table(
        outcomes(response_log.read()).drop("kind", "range_start"), f"{folder}/outcomes"
    )
    write_report(results.filter(~col("succeeded")), folder, "failed_urls", strict)

    response_bodies = response_log.read().filter("answered").select("url", "body")
    return results.drop("attempt").join(response_bodies, "url", "left")


def rest_paged_scan(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    kinds: tuple[str, ...] = tuple(RECORD_LABELS),
    target_height: int | None = None,
    cursor_bound: int | None = None,
) -> DataFrame:
    """Follow each request's pagination links, write its pages, and report where and why it stopped.

    Ledger scans also stop at the page that reaches ``target_height``, and paging token scans at
    the page that passes ``cursor_bound``.
    """
    responses = API_RESPONSES.read(spark, source).filter(col("kind").isin(*kinds))
    height_bounded_kinds = [
        kind for kind in kinds if ENVELOPES[kind].stop == TARGET_HEIGHT
    ]
    bound = when(col("kind").isin(height_bounded_kinds), target_height).otherwise(
        cursor_bound
    )
    first_pages = responses.filter(~col("url").rlike(_CONTINUATION))
    scan = PagedScan(
        first_pages.select("url", bound.alias("bound")).distinct(), responses, kinds
    )

    folder = output_folder(spark, output, "scans")
    visits = write_table(scan.visits(), f"{folder}/visits")
    pages = visits.join(responses, ["url", "attempt"])
    save_table(
        pages.select("start_url", "page_no", *responses.columns), f"{folder}/pages"
    )
    return visits.select("start_url", "page_no", "url", "record_count", "stop_reason")


def parse_records(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Explode each fetched page into one row per record and quarantine malformed response bodies.

    A rejected page produces a single row at position 0, and none of its records are returned.
    """
    is_rejected = col("records").isNull()
    pages = materialize(
        parse_pages(API_RESPONSES.read(spark, source), RECORD_LABELS).select(
            "url",
            "attempt",
            "kind",
            "records",
            when(is_rejected, col("body")).alias("body"),
        )
    )
    folder = output_folder(spark, output, "records")
    write_report(pages.filter(is_rejected).drop("records"), folder, "quarantine")

    label_schema = ", ".join(
        f"{name} string" for names in RECORD_LABELS.values() for name in names
    )
    label_exprs = (
        when(
            col("kind") == kind,
            struct(
                col("fields")[id_field].alias("record_id"),
                col("fields")[type_field].alias("record_type"),
            ),
        )
        for kind, (id_field, type_field) in RECORD_LABELS.items()
    )
    return (
        pages.filter(is_rejected | (array_size("records") > 0))
        .withColumn("rejected", is_rejected)
        .select("url", "attempt", "kind", "rejected", posexplode_outer("records"))
        .withColumn("fields", from_json("col", label_schema))
        .withColumn("labels", coalesce(*label_exprs))
        .select(
            "url",
            "attempt",
            coalesce(col("pos") + 1, lit(0)).alias("position"),
            "rejected",
            "labels.*",
            when(~col("rejected"), coalesce("col", lit("null"))).alias("record"),
        )
    )
