"""Tests for requests, retries, pagination and landing, using plain functions as fake providers.

All providers and responses are synthetic. No network calls are made.
"""

import json
import sys
import threading
from itertools import pairwise
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import parse_qs, urlsplit

import pyarrow as pa
import pytest
from pyspark import TaskContext, cloudpickle
from pyspark.sql.functions import lit, unix_micros

from ledgermill.chains import HEDERA, STELLAR
from ledgermill.plans.api import live, traffic
from ledgermill.plans.hedera.details import hedera_contracts
from ledgermill.plans.hedera.lookups import FETCHED_CONTRACT_STATES
from ledgermill.plans.stellar.ingest import stellar_trades
from ledgermill.plans.storage.heights import height_ranges
from ledgermill.sinks.manifest import Manifest
from ledgermill.sinks.reports import IncompleteRunError
from ledgermill.sources import client, landed, responses
from ledgermill.sources.client import Client, Reply
from ledgermill.sources.responses import is_valid_response, parse_pages
from ledgermill.sources.rest import Provider, ResponseLog, Transport, outcomes
from tests import samples
from tests.samples import (
    LEDGER_ID_STRIDE,
    to_compact_json,
    make_response,
    make_stellar_page,
)
from tests.support import Stopped, create_df, stop, to_sorted_tuples

cloudpickle.register_pickle_by_value(sys.modules["tests"])

BASE_URL = "https://provider.example"
REQUEST_SCHEMA = "url string, kind string, range_start bigint, bound bigint"


def make_provider(send, **settings):
    return Provider(
        BASE_URL, **{"concurrency": 8, "pause": 0} | settings, transport=Transport(send)
    )


def make_cursor_page(path, query, records, page_size=200):
    """Return the page after the cursor. Links are absolute, and an empty page links to itself."""

    def token_sort_key(token):
        return [*map(int, token.split("-")), sys.maxsize][:2]

    cursor = query.get("cursor", ["0"])[0]
    page = [
        record
        for record in records
        if token_sort_key(record["paging_token"]) > token_sort_key(cursor)
    ][:page_size]
    next_cursor = page[-1]["paging_token"] if page else cursor
    next_url = (
        f"https://elsewhere.example{path}?cursor={next_cursor}&order=asc&limit=200"
    )
    return Reply(200, to_compact_json(make_stellar_page(page, next_url)))


def stellar_node(url, attempt, request):
    """Simulate a Stellar node with its head at ledger 1,500.

    Only ledger 5 has transactions. Ledgers 101 to 200 and 722 have 11 trades each.
    """
    assert url.startswith(f"{BASE_URL}/")
    path = urlsplit(url).path
    query = parse_qs(urlsplit(url).query)
    ledgers = [
        samples.ledger(n, (1, 0, 1, 1) if n == 5 else (0, 0, 0, 0))
        for n in range(2, 1501)
    ]
    if query.get("order") == ["desc"]:
        return Reply(200, to_compact_json(make_stellar_page(ledgers[-1:], None)))
    if (last_segment := path.rpartition("/")[2]).isdigit():
        return Reply(
            200,
            to_compact_json(
                ledgers[int(last_segment) - 2] | {"_links": {"self": {"href": path}}}
            ),
        )
    records_by_endpoint = {
        "ledgers": ledgers,
        "transactions": [
            samples.make_xlm_transaction(5, n, fee_charged="100", result_xdr="AA")
            for n in range(250)
        ],
        "operations": [samples.operation(5) | {"from": "GA", "limit": "5.0"}],
        "effects": [{"paging_token": f"{5 * LEDGER_ID_STRIDE + 4097}-1"}],
        "trades": [
            samples.make_trade(n, i, 0)
            for n in (*range(101, 201), 722)
            for i in range(1, 12)
        ],
    }
    return make_cursor_page(path, query, records_by_endpoint[last_segment])


def hedera_node(url, attempt, request):
    """Simulate a Hedera node where block 1 creates a contract and calls it."""
    path = urlsplit(url).path.removeprefix("/api/v1/")
    query = parse_qs(urlsplit(url).query)
    create_tx = samples.hbar(
        samples.make_consensus_timestamp(1), "CONTRACTCREATEINSTANCE", "C", max_fee="9"
    )
    call_tx = samples.hbar(
        samples.make_consensus_timestamp(1, 1),
        "CONTRACTCALL",
        "C",
        transaction_id="call",
    )
    match path.rstrip("/").split("/"):
        case ["blocks"]:
            body = {"blocks": [samples.block(7199)]}
        case ["blocks", number]:
            body = samples.block(int(number))
        case ["transactions"] if "after" in query:
            body = {"transactions": [call_tx], "links": {"next": None}}
        case ["transactions"] if (
            f"gte:{samples.make_consensus_timestamp(1)}" in query["timestamp"]
        ):
            body = {
                "transactions": [create_tx],
                "links": {"next": "/api/v1/transactions?after=1"},
            }
        case ["contracts", contract_id]:
            body = {
                "contract_id": contract_id,
                "timestamp": {"from": samples.make_consensus_timestamp(1), "to": None},
            }
        case ["contracts", _, "state"]:
            body = {
                "state": [
                    {
                        "slot": "0x0",
                        "value": "0x1",
                        "timestamp": samples.make_consensus_timestamp(-5),
                    }
                ]
            }
        case ["contracts", contract_id, "results", timestamp]:
            body = {"contract_id": contract_id, "timestamp": timestamp, "from": "0x7"}
        case _:
            body = {"transactions": [], "actions": []}
    return Reply(200, to_compact_json(body))


def make_failing_node(node, url_substring, reply=Reply(503, None)):
    """Wrap a node to return ``reply`` for every URL containing ``url_substring``."""
    return lambda url, *args: reply if url_substring in url else node(url, *args)


def test_height_ranges_lag_chain_head_by_one_range(spark):
    assert to_sorted_tuples(height_ranges(spark, STELLAR, head=2161)) == [
        (2, 2, 721),
        (722, 722, 1441),
    ]
    assert to_sorted_tuples(height_ranges(spark, HEDERA, 10**6, 3600, 3600)) == [
        (3600, 3600, 7199)
    ]
    assert height_ranges(spark, HEDERA, head=7198).isEmpty()


def test_worker_sleeps_before_each_attempt_and_after_each_failure(monkeypatch):
    events = []
    replies = iter(
        [TimeoutError(), Reply(404, "{}"), Reply(200, '{"cut'), Reply(200, "{}")]
    )

    def send(url, attempt, request):
        events.append(f"attempt {attempt}")
        if isinstance(reply := next(replies), Exception):
            raise reply
        return reply

    monkeypatch.setattr(client.time, "sleep", events.append)
    fetch = Client(BASE_URL, send, 1, 1.5, 5, pa.schema([("status", pa.int32())]))
    request = {"url": "/x", "kind": "block"}
    (log,) = fetch(iter([pa.RecordBatch.from_pylist([request])]))
    assert log["status"].to_pylist() == [None, 404, 200, 200]
    failure_events = [
        event
        for attempt_no in (1, 2, 3)
        for event in (1.5, f"attempt {attempt_no}", 1.5)
    ]
    assert events == [*failure_events, 1.5, "attempt 4"]


def test_next_link_to_another_host_is_not_followed():
    requested_urls = []

    def send(url, attempt, request):
        requested_urls.append(url)
        return Reply(
            200,
            to_compact_json({"actions": [], "links": {"next": "@elsewhere.example/x"}}),
        )

    fetch = Client(BASE_URL, send, 1, 0, 2, pa.schema([("status", pa.int32())]))
    request = {"url": "/x", "kind": "actions", "follow_links": True}
    log = pa.Table.from_batches(fetch(iter([pa.RecordBatch.from_pylist([request])])))
    assert (requested_urls, log["status"].to_pylist()) == (
        [f"{BASE_URL}/x"],
        [200, None, None],
    )


@pytest.mark.parametrize("status", [200, 401, 404, 502, 503])
def test_connection_pool_returns_status_and_body_for_any_response(monkeypatch, status):
    mock_connect = Mock()
    mock_connect.return_value.getresponse.return_value = Mock(
        status=status, read="é".encode
    )
    monkeypatch.setattr(client, "HTTPSConnection", mock_connect)
    assert client.ConnectionPool().get(f"{BASE_URL}/a?b", 1, {}) == (status, "é")
    assert mock_connect.return_value.request.call_args.args == ("GET", "/a?b")


def test_worker_reuses_connection_until_it_fails(monkeypatch):
    mock_connect = Mock()
    response = Mock(status=200, read="{}".encode)
    mock_connect.return_value.getresponse.side_effect = [
        response,
        response,
        ConnectionResetError(),
        response,
    ]
    monkeypatch.setattr(client, "HTTPSConnection", mock_connect)
    fetch = Client(BASE_URL, None, 1, 0, 5, pa.schema([("status", pa.int32())]))
    (log,) = fetch(
        iter([pa.RecordBatch.from_pylist([{"url": "/x", "kind": "block"}] * 3)])
    )
    assert log["status"].to_pylist() == [200, 200, None, 200]
    assert mock_connect.call_count == mock_connect.return_value.close.call_count == 2


def test_fetch_uses_full_configured_concurrency(spark):
    def echo_worker_id(*_):
        return Reply(
            200,
            to_compact_json(
                {"lane": [TaskContext.get().partitionId(), threading.get_ident()]}
            ),
        )

    requests_df = create_df(
        spark, REQUEST_SCHEMA, [(f"/{n}", "block", None, None) for n in range(70)]
    )
    attempts_df = make_provider(echo_worker_id, concurrency=7, pause=0.05).fetch(
        requests_df
    )
    assert len(set(to_sorted_tuples(attempts_df, "body"))) == 7


def test_interrupted_fetch_preserves_committed_responses(spark, output):
    class CrashingTransport(Transport):
        def fetch(self, *args):
            return super().fetch(*args) if log.read().isEmpty() else stop()

    log = ResponseLog(spark, output)
    requests_df = create_df(
        spark, REQUEST_SCHEMA, [(f"/{n}", "block", 0, None) for n in range(20)]
    )
    provider = make_provider(lambda *_: Reply(200, '{"run":2}'), requests_per_commit=10)
    with pytest.raises(Stopped):
        log.land(
            requests_df,
            provider.with_settings(
                transport=CrashingTransport(lambda *_: Reply(200, "{}"))
            ),
        )
    committed_rows = to_sorted_tuples(log.read(), "url", "body")
    log.land(requests_df, provider)
    assert 0 < len(committed_rows) < 20 == log.read().count()
    assert set(committed_rows) < set(to_sorted_tuples(log.read(), "url", "body"))


def test_replay_matches_live_fetch_for_same_responses(spark):
    first_url, second_url, other_url = (
        samples.make_actions_url("t", after_index) for after_index in (None, 0, 1)
    )
    # The truncated body is synthetic test data.
    recorded_rows = [
        make_response(first_url, "actions", '{"actions":', attempt=1),
        samples.make_actions_response(first_url, [0], second_url, attempt=3),
        samples.make_actions_response(first_url, [9], None, attempt=4),
        samples.make_actions_response(other_url, [2], second_url),
        samples.make_actions_response(second_url, [1], first_url),
        make_response("/gone", "block", {}, attempt=5, status=404),
    ]
    replies = {
        (row["url"], row["attempt"]): Reply(row["status"], row["body"])
        for row in recorded_rows
    }

    def node(url, attempt, request):
        return replies.get((url.removeprefix(BASE_URL), attempt), Reply(None, None))

    endpoints = [
        (first_url, "actions"),
        (other_url, "actions"),
        ("/gone", "block"),
        ("/unknown", "block"),
    ]
    requests_df = create_df(
        spark, REQUEST_SCHEMA, [(*endpoint, 0, None) for endpoint in endpoints]
    )
    recorded_df = create_df(
        spark, landed.API_RESPONSES.schema, (row.values() for row in recorded_rows)
    )
    replayed_rows, live_rows = (
        to_sorted_tuples(
            provider.fetch(requests_df, ["actions", "block"]).drop("fetched_at")
        )
        for provider in (Provider.replaying(recorded_df), make_provider(node))
    )
    assert replayed_rows == live_rows and len(live_rows) == 15


def test_replay_fails_unrecorded_attempts_and_preserves_duplicates(spark):
    # The truncated body is synthetic test data.
    recorded_rows = [
        *[("/twice", 2, 503, None), ("/twice", 4, 200, "{}")] * 2,
        ("/twice", 5, 200, '{"late":1}'),
        ("/odd", None, 200, "{}"),
        ("/odd", 0, 200, "{}"),
        ("/odd", 1, None, "{}"),
        *[("/odd", 3, 200, "{")] * 2,
        ("/odd", 6, 200, "{}"),
        (None, 1, 200, "{}"),
    ]
    recorded_df = create_df(
        spark, "url string, attempt int, status int, body string", recorded_rows
    )
    requests_df = create_df(
        spark,
        REQUEST_SCHEMA,
        [(url, "block", 0, None) for url in ("/twice", "/odd", None)],
    )
    provider = Provider.replaying(recorded_df.withColumn("kind", lit("block")))
    attempts_df = provider.fetch(requests_df.union(requests_df), ["block"])
    assert to_sorted_tuples(
        attempts_df, "url", "try_no", "status", "body", "answered"
    ) == [
        *[(None, try_no, None, None, False) for try_no in range(1, 6)],
        ("/odd", 1, None, "{}", False),
        ("/odd", 2, None, None, False),
        *[("/odd", 3, 200, "{", False)] * 2,
        ("/odd", 4, None, None, False),
        ("/odd", 5, None, None, False),
        ("/twice", 1, None, None, False),
        *[("/twice", 2, 503, None, False)] * 2,
        ("/twice", 3, None, None, False),
        *[("/twice", 4, 200, "{}", True)] * 2,
    ]
    assert provider.fetch(requests_df.limit(0), ["block"]).isEmpty()


def test_rate_limit_is_enforced_across_tasks(spark, output):
    requests_df = create_df(
        spark, REQUEST_SCHEMA, [(f"/{n}", "block", None, None) for n in range(30)]
    )
    log = ResponseLog(spark, output)
    log.land(
        requests_df,
        make_provider(lambda *_: Reply(200, "{}"), concurrency=3, pause=0.2),
    )
    timestamps = [
        ts for (ts,) in to_sorted_tuples(log.read().select(unix_micros("fetched_at")))
    ]
    assert len(timestamps) == 30
    assert all(
        later - earlier >= 200_000 for earlier, later in zip(timestamps, timestamps[3:])
    )


@pytest.mark.parametrize(
    ("kind", "cursor", "bound", "pages", "option"),
    [
        ("ledgers", 2 * LEDGER_ID_STRIDE, 900, 5, "target_height"),
        ("ledgers", 2 * LEDGER_ID_STRIDE, 202, 1, "target_height"),
        ("trades", 0, 119 * LEDGER_ID_STRIDE + 4097, 2, "cursor_bound"),
        ("trades", 0, 119 * LEDGER_ID_STRIDE + 4096, 1, "cursor_bound"),
    ],
)
def test_fetching_and_reading_stop_at_the_same_page(
    spark, output, kind, cursor, bound, pages, option
):
    def node(url, *args):
        return stellar_node(url.replace("start=", "cursor="), *args)

    log = ResponseLog(spark, output)
    requests_df = create_df(
        spark, REQUEST_SCHEMA, [(f"/{kind}?start={cursor}", kind, 2, bound)]
    )
    log.land(requests_df, make_provider(node), [kind])
    assert log.read().count() == pages
    pages_df = traffic.rest_paged_scan(spark, output, kinds=(kind,), **{option: bound})
    assert to_sorted_tuples(pages_df.dropna(), "page_no", "stop_reason") == [
        (pages, option)
    ]


def test_failed_scan_resumes_from_missing_page(spark, output):
    failing_node = make_failing_node(stellar_node, f"cursor={202 * LEDGER_ID_STRIDE}")
    log = ResponseLog(spark, output)
    requests_df = create_df(
        spark,
        REQUEST_SCHEMA,
        [(f"/ledgers?cursor={2 * LEDGER_ID_STRIDE}", "ledgers", 2, 500)],
    )
    log.land(requests_df, make_provider(failing_node), ["ledgers"])
    assert to_sorted_tuples(outcomes(log.read()), "attempts", "succeeded") == [
        (1, True),
        (5, False),
    ]
    log.land(requests_df, make_provider(stellar_node), ["ledgers"])
    succeeded_df = outcomes(log.read()).filter("succeeded")
    assert to_sorted_tuples(succeeded_df, "attempt", "attempts") == [
        (1, 1),
        (1, 1),
        (6, 1),
    ]
    assert log.read().count() == 8


def test_task_retry_does_not_duplicate_pages(spark, output):
    def crashing_node(url, attempt, request):
        if (
            f"cursor={402 * LEDGER_ID_STRIDE}" in url
            and TaskContext.get().attemptNumber() == 0
        ):
            raise SystemError("the executor is gone")
        return stellar_node(url, attempt, request)

    log = ResponseLog(spark, output)
    requests_df = create_df(
        spark,
        REQUEST_SCHEMA,
        [(f"/ledgers?cursor={2 * LEDGER_ID_STRIDE}", "ledgers", 2, 500)],
    )
    log.land(requests_df, make_provider(crashing_node, concurrency=1), ["ledgers"])
    assert to_sorted_tuples(log.read(), "attempt", "status") == [(1, 200)] * 3


def test_url_is_not_refetched_for_another_range(spark, output):
    log = ResponseLog(spark, output)
    for range_start in (0, 3600):
        requests_df = create_df(
            spark, REQUEST_SCHEMA, [("/shared", "stateproof", range_start, None)] * 2
        )
        log.land(
            requests_df, make_provider(lambda *_: Reply(200, "{}")), ["stateproof"]
        )
    assert to_sorted_tuples(log.read(), "url", "attempt") == [("/shared", 1)]


def test_fetched_stellar_range_is_readable_by_downstream_jobs(spark, output):
    settings = {"address": BASE_URL, "pause": 0, "transport": Transport(stellar_node)}
    summary_df = live.fetch_chain(
        spark, output, network="stellar", strict=True, **settings
    )
    url_counts = dict(to_sorted_tuples(summary_df.groupBy("kind").count()))
    assert (
        url_counts["ledger"],
        url_counts["ledgers"],
        url_counts["transactions"],
    ) == (1, 4, 3)

    ledgers_df = landed.XLM_LEDGERS.read(spark, output)
    assert to_sorted_tuples(ledgers_df, "sequence") == [
        (sequence,) for sequence in range(2, 722)
    ]
    assert ledgers_df.filter("sequence = 2").first().links.self.href == "/ledgers/2"
    transactions_df = landed.XLM_TRANSACTIONS.read(spark, output)
    decoded_rows = to_sorted_tuples(transactions_df, "fee_charged", "other_fields")
    assert decoded_rows == [(100, '{"result_xdr":"AA"}')] * 250
    operations_df = landed.XLM_OPERATIONS.read(spark, output)
    assert to_sorted_tuples(operations_df, "from_account", "trust_limit") == [
        ("GA", "5.0")
    ]
    assert stellar_trades(spark, output).count() == 1100


def test_hedera_rerun_retries_only_failed_requests(spark, output):
    settings = {"address": BASE_URL, "pause": 0, "transport": Transport(hedera_node)}
    bad_proof_settings = {
        "transport": Transport(
            make_failing_node(hedera_node, "call/stateproof", Reply(200, "{"))
        )
    }
    with pytest.raises(IncompleteRunError):
        live.fetch_chain(
            spark,
            output,
            network="hedera",
            strict=True,
            **settings | bad_proof_settings,
        )
    assert Manifest(spark, f"{output}/fetched/hedera").done().isEmpty()
    attempt_count = ResponseLog(spark, output).read().count()
    for _ in range(2):
        live.fetch_chain(spark, output, network="hedera", strict=True, **settings)
        assert ResponseLog(spark, output).read().count() == attempt_count + 1
        assert to_sorted_tuples(Manifest(spark, f"{output}/fetched/hedera").done()) == [
            (0, 1)
        ]

    assert landed.HBAR_BLOCKS.read(spark, output).count() == 3600
    assert to_sorted_tuples(
        landed.HBAR_TRANSACTIONS.read(spark, output), "max_fee"
    ) == [(None,), (9,)]
    assert (
        to_sorted_tuples(landed.HBAR_RESULTS.read(spark, output), "from_address")
        == [("0x7",)] * 2
    )
    assert landed.HBAR_TOKENS.read(spark, output).isEmpty()
    assert to_sorted_tuples(hedera_contracts(spark, output), "timestamp_from") == [
        (samples.make_consensus_timestamp(1),)
    ]
    lookup = FETCHED_CONTRACT_STATES
    requests_df = lookup.requests(landed.HBAR_TRANSACTIONS.read(spark, output))
    states_df = lookup.serve(requests_df, lookup.source.read(spark, output)).found
    assert (
        to_sorted_tuples(states_df, "value", "written_timestamp")
        == [("0x1", samples.make_consensus_timestamp(-5))] * 2
    )


def test_blocks_are_landed_only_after_their_transactions(spark, output):
    ranges = [(0, 1, 2), (3600, 3600, 3600)]
    ranges = create_df(
        spark, "range_start bigint, first_height bigint, last_height bigint", ranges
    )
    for node, expected in (
        (make_failing_node(hedera_node, "after=1"), [2, 3600]),
        (hedera_node, [1, 2, 3600]),
    ):
        live.fetch_hedera(ranges, make_provider(node), output)
        assert to_sorted_tuples(landed.HBAR_BLOCKS.read(spark, output), "number") == [
            (n,) for n in expected
        ]


def test_unresponsive_provider_raises_incomplete_run_error(spark, output):
    settings = {
        "address": BASE_URL,
        "pause": 0,
        "transport": Transport(lambda *_: Reply(None, None)),
    }
    with pytest.raises(IncompleteRunError):
        live.fetch_chain(spark, output, network="hedera", strict=True, **settings)


def test_lookups_are_landed_and_failures_reported(spark, land, output):
    source = land(
        api_responses=[
            make_response("/a", "block", {}),
            make_response("/b", "block", "", 5, 503),
        ]
    )
    with pytest.raises(IncompleteRunError):
        traffic.rest_lookup(spark, source, output, strict=True)
    report_df = spark.read.parquet(f"{output}/lookups/reports/failed_urls")
    assert to_sorted_tuples(report_df, "url", "attempts") == [("/b", 5)]
    replayed_df = traffic.rest_lookup(spark, source, output)
    assert to_sorted_tuples(replayed_df) == [
        ("/a", True, 1, 200, "{}"),
        ("/b", False, 5, 503, None),
    ]

    echo_transport = Transport(lambda url, *_: Reply(200, json.dumps({"asked": url})))
    retried_df = traffic.rest_lookup(
        spark, source, output, address=BASE_URL, transport=echo_transport, pause=0
    )
    assert to_sorted_tuples(retried_df, "url", "body") == [
        ("/a", "{}"),
        ("/b", f'{{"asked": "{BASE_URL}/b"}}'),
    ]


def test_client_and_readers_agree_on_validity_of_corrupted_bodies(spark):
    body = to_compact_json(
        make_stellar_page([{"id": "a\\", "n": [1.5, None, True]}, {}], "/next")
    )
    corrupted_bodies = {
        body[:i] + suffix for i in range(len(body)) for suffix in ("", body[i + 1 :])
    }
    attempts_df = create_df(
        spark, "body string", [(text,) for text in corrupted_bodies]
    )
    attempts_df = attempts_df.withColumns({"kind": lit("effects"), "status": lit(200)})
    validated_df = parse_pages(attempts_df, ["effects"]).select(
        "body", "whole", is_valid_response()
    )
    is_valid = {
        text: client.parse_object(text) is not None for text in corrupted_bodies
    }
    assert to_sorted_tuples(validated_df) == sorted(
        (text, is_valid[text], is_valid[text]) for text in corrupted_bodies
    )


@pytest.mark.parametrize("later_path", ["t", "elsewhere"])
def test_pagination_handles_long_scans_and_cross_path_links(
    spark, land, monkeypatch, later_path
):
    monkeypatch.setattr(responses, "_FEW_PAGES", 3)
    urls = [
        samples.make_actions_url("t"),
        *(samples.make_actions_url(later_path, n) for n in range(3)),
    ]
    pages = [
        samples.make_actions_response(url, [0], next_url)
        for url, next_url in pairwise([*urls, urls[1]])
    ]
    pages_df = traffic.rest_paged_scan(spark, land(api_responses=pages))
    assert to_sorted_tuples(pages_df, "page_no", "url") == list(enumerate(urls, 1))


def test_scanned_pages_are_landed_and_rejected_bodies_quarantined(spark, land, output):
    first_url = samples.make_actions_url("t")
    second_url = samples.make_actions_url("t", 0)
    truncated_response = make_response(
        second_url, "actions", '{"actions":[{"index":1},'
    )
    source = land(
        api_responses=[
            samples.make_actions_response(first_url, [0], second_url),
            truncated_response,
        ]
    )
    traffic.rest_paged_scan(spark, source, output)
    traffic.parse_records(spark, source, output)

    pages_df = spark.read.parquet(str(Path(output, "scans", "pages")))
    assert to_sorted_tuples(pages_df, "start_url", "page_no", "url") == [
        (first_url, 1, first_url)
    ]
    quarantine_df = spark.read.parquet(
        str(Path(output, "records", "reports", "quarantine"))
    )
    assert to_sorted_tuples(quarantine_df, "url", "body") == [
        (second_url, truncated_response["body"])
    ]
