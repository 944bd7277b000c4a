"""Extract successful responses, pages, paginated scans and records from the request log."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    get_json_object,
    lit,
    min_by,
    posexplode_outer,
    regexp_replace,
    struct,
    substring_index,
    transform,
    when,
)

from ledgermill.functions.columns import ColumnOrName, integer_divide
from ledgermill.functions.json import is_json_object, parse_json_object
from ledgermill.functions.tokens import parse_paging_token
from ledgermill.operators.keys import skew_safe_join, deduplicate_by_key
from ledgermill.operators.links import follow_links, follow_links_within_groups
from ledgermill.operators.windows import SplitWindow, group_sum, sum_preceding
from ledgermill.sources.paging import ENVELOPES, ORIGIN_PATTERN, Envelope
from ledgermill.workspace import materialize

_PAGES_PER_PART = 65_536
# Maximum number of pages per URL path for which links are traversed within a single row.
_FEW_PAGES = 256


def is_valid_response() -> Column:
    """Check whether an attempt returned HTTP 200 and a valid JSON object."""
    return col("status").eqNullSafe(200) & is_json_object("body")


def url_path(url: str) -> Column:
    """Strip the query string from a URL column."""
    return substring_index(url, "?", 1).alias("path")


def filter_by_request_paths(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Keep attempts whose URL path matches a request's. A scan's pages normally share one path."""
    paths = requests.select(url_path("url")).distinct()
    return skew_safe_join(
        responses.select("*", url_path("url")), paths, ["path"], "left_semi"
    ).drop("path")


def answers(responses: DataFrame, kind: str | None = None) -> DataFrame:
    """Return the first successful attempt for each URL, optionally filtered by request kind."""
    if kind is not None:
        responses = responses.filter(col("kind") == kind)
    return deduplicate_by_key(
        responses.filter(is_valid_response()), ["url"], prefer="attempt"
    )


def parse_pages(responses: DataFrame, kinds: Collection[str]) -> DataFrame:
    """Parse the HTTP 200 response bodies of the given paginated request kinds.

    Adds ``whole`` (whether the body parsed), ``records`` as JSON strings and ``record_count`` (both
    null if the array is missing), ``next_url``, ``mark`` (the highest bound that stops a scan at
    this page) and ``bound_reason``. All kinds are parsed in one pass, each with its own envelope.
    """
    kinds_by_envelope: dict[Envelope, list[str]] = {}
    for kind in kinds:
        kinds_by_envelope.setdefault(ENVELOPES[kind], []).append(kind)
    page_cols: dict[str, Column] = {}
    cases_by_field: dict[str, list[Column]] = {}
    for index, (envelope, envelope_kinds) in enumerate(kinds_by_envelope.items()):
        page_col = f"_page_{index}"
        matches_kind = col("kind").isin(envelope_kinds)
        page_cols[page_col] = when(matches_kind, _parse_envelope(envelope))
        for name, value in _extract_page_fields(page_col, envelope).items():
            cases_by_field.setdefault(name, []).append(when(matches_kind, value))
    parsed_cols = (
        coalesce(*cases).alias(name) for name, cases in cases_by_field.items()
    )
    ok_responses = responses.filter(
        (col("status") == 200) & col("kind").isin(list(kinds))
    )
    return ok_responses.withColumns(page_cols).select(*responses.columns, *parsed_cols)


def _parse_envelope(envelope: Envelope) -> Column:
    schema = f"{_nested_field_ddl(envelope.records, 'array<string>')}, {_nested_field_ddl(envelope.next_link, 'string')}"
    return parse_json_object("body", f"struct<{schema}>")


def _extract_page_fields(page_col: str, envelope: Envelope) -> dict[str, Column]:
    records = col(f"{page_col}.{envelope.records}")
    high_watermark = lit(None)
    stop_reason = lit(None)
    if stop := envelope.stop:
        cursors = transform(
            records,
            lambda record: parse_paging_token(
                get_json_object(record, f"$.{stop.field}")
            ),
        )
        high_watermark = array_max(cursors) - stop.beyond
        stop_reason = lit(stop.reason)
    return {
        "whole": col(page_col).isNotNull(),
        "records": records,
        "record_count": array_size(records),
        "next_url": regexp_replace(
            f"{page_col}.{envelope.next_link}", ORIGIN_PATTERN, ""
        ),
        "mark": high_watermark.cast("bigint"),
        "bound_reason": stop_reason.cast("string"),
    }


def _nested_field_ddl(path: str, leaf_type: str) -> str:
    """Build the DDL for a field at a dotted path: ``a.b`` becomes ``a: struct<b: ...>``."""
    *parents, leaf = path.split(".")
    return reduce(
        lambda acc, name: f"{name}: struct<{acc}>",
        reversed(parents),
        f"{leaf}: {leaf_type}",
    )


class PagedScan:
    """Reconstructs paginated scans from landed pages. Traversal uses only next links, not bodies.

    ``requests`` has one row per scan: its first ``url``, an optional ``bound`` for its kind's stop
    condition, and any other non-null columns, which are passed through. Only pages that share a URL
    path with a request are parsed, unless one of them links to a different path.
    """

    def __init__(
        self, requests: DataFrame, responses: DataFrame, kinds: Collection[str]
    ):
        self._responses = responses.filter(col("kind").isin(*kinds))
        self._kinds = kinds
        has_bound = "bound" in requests.columns
        bound = col("bound") if has_bound else lit(None)
        self._scan = [*requests.drop("url", "bound").columns, "start_url"]
        scans = requests.withColumns(
            {"start_url": col("url"), "limit": bound.cast("bigint")}
        )
        scans = materialize(scans.select(*self._scan, "limit", "url"))
        pages = self._page_facts(
            filter_by_request_paths(self._responses, scans), has_bound
        )
        path_changes = bool_or(url_path("next_url") != url_path("url")).alias("leaves")
        path_stats = pages.groupBy(url_path("url")).agg(
            path_changes, count("*").alias("pages")
        )
        has_cross_path_links, max_pages = path_stats.agg(
            F.max("leaves"), F.max("pages")
        ).first()
        if has_cross_path_links:
            pages = self._page_facts(self._responses, has_bound)
        links = pages.withColumnsRenamed({"url": "node", "next_url": "successor"})
        scans = scans.withColumnRenamed("url", "node")
        if has_cross_path_links or (max_pages or 0) > _FEW_PAGES:
            traversal = follow_links(scans, links)
        else:
            traversal = follow_links_within_groups(scans, links, url_path("node"))
        visited_pages = traversal.select(
            *self._scan,
            col("limit").alias("bound"),
            (col("step") + 1).alias("page_no"),
            col("node").alias("url"),
        )
        self._visits = materialize(visited_pages.join(pages, "url", "left"))

    def _page_facts(self, responses: DataFrame, has_bound: bool) -> DataFrame:
        # The "mark" column requires parsing every record, so compute it only for bounded scans.
        high_watermark = "mark" if has_bound else lit(None).cast("bigint").alias("mark")
        metadata_cols = "record_count", "next_url", high_watermark, "bound_reason"
        return materialize(get_successful_pages(responses, self._kinds, *metadata_cols))

    def visited(self) -> DataFrame:
        """Return one row per scan and visited page: ``bound``, 1-based ``page_no`` and ``url``."""
        return self._visits.select(*self._scan, "bound", "page_no", "url")

    def visits(self) -> DataFrame:
        """Return the visited pages with their successful ``attempt`` and ``record_count``.

        ``stop_reason`` is set on a scan's last page. ``complete`` is true if every page of the scan
        has a successful response, and ``records_before`` counts the records on preceding pages.
        """
        is_missing = col("attempt").isNull()
        window = SplitWindow(
            self._scan, ["page_no"], integer_divide("page_no", _PAGES_PER_PART)
        )
        visits = window.apply(
            self._visits,
            page_count=group_sum(lit(1)),
            unanswered=group_sum(is_missing.cast("int")),
            records_before=sum_preceding("record_count"),
        )
        stop_reason = (
            when(is_missing, "no_answer")
            .when(col("mark") >= col("bound"), col("bound_reason"))
            .when(col("next_url").isNull(), "no_link")
            .otherwise("repeated_link")
        )
        return visits.select(
            *self._scan,
            "page_no",
            "url",
            "attempt",
            "record_count",
            "records_before",
            when(col("page_no") == col("page_count"), stop_reason).alias("stop_reason"),
            (col("unanswered") == 0).alias("complete"),
        )

    def records(self) -> DataFrame:
        """Return each ``record`` of the complete scans as JSON, with its 1-based ``position``.

        The required bodies are shuffled by URL before parsing. Bodies of one kind are colocated in
        the log and compress well, so a broadcast join would skew most records into a few tasks.
        """
        has_records = col("record_count") > 0
        non_empty_pages = self.visits().filter(col("complete") & has_records)
        bodies = self._responses.select("url", "attempt", "kind", "status", "body")
        bodies = bodies.join(
            self._visits.filter(has_records), ["url", "attempt"], "left_semi"
        )
        join_keys = [name for name in bodies.columns if name in non_empty_pages.columns]
        position = col("records_before") + col("_index") + 1
        # posexplode_outer adds no rows here, but stops Spark re-parsing to filter out empty arrays.
        return (
            parse_pages(
                non_empty_pages.join(bodies.hint("merge"), join_keys), self._kinds
            )
            .select("*", posexplode_outer("records").alias("_index", "record"))
            .select(*self._scan, position.alias("position"), "record")
        )

    def broken(self) -> DataFrame:
        """Return each incomplete scan's last visited page, which has no successful response."""
        return self._visits.filter(col("attempt").isNull()).select(
            *self.visited().columns
        )


def get_successful_pages(
    responses: DataFrame, kinds: Collection[str], *columns: ColumnOrName
) -> DataFrame:
    """Return the first successful ``attempt`` per ``url``, with the given parsed page columns."""
    # Drop truncated bodies after the aggregation; filtering before it would parse bodies twice.
    page = struct("attempt", *columns)
    return (
        parse_pages(responses, kinds)
        .groupBy("url")
        .agg(min_by(page, when(col("whole"), col("attempt"))).alias("page"))
        .filter(col("page").isNotNull())
        .select("url", "page.*")
    )
