"""Check jobs against a pure Python reference, using recorded responses from both providers."""

import json
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import pyarrow.parquet as pq
import pytest

from ledgermill.chains import HEDERA, STELLAR, Chain
from ledgermill.plans.api.live import live_api_ingest
from ledgermill.plans.hedera import names
from ledgermill.sources.client import parse_object
from ledgermill.sources.landed import HBAR_BLOCKS, XLM_LEDGERS
from tests.samples import LEDGER_ID_STRIDE
from tests.support import to_sorted_tuples

HEDERA_LIST_FIELDS = {"block_head": "blocks", "block_transactions": "transactions"}
HEDERA_LIST_FIELDS |= {"state": "state", "actions": "actions"}
LEDGER_QUERY = "order=asc&limit=200&include_failed=true"


def parse_page(kind: str, body: dict) -> tuple[list[dict], str | None]:
    if kind in HEDERA_LIST_FIELDS:
        return body[HEDERA_LIST_FIELDS[kind]], body.get("links", {}).get("next")
    if "_embedded" in body:
        return body["_embedded"]["records"], body["_links"]["next"]["href"]
    return [body], None


class ReplaySession:
    """Reference client that replays recorded requests sequentially and tracks each outcome."""

    def __init__(self, attempts: list[dict]) -> None:
        self._attempts = attempts
        self.answers: dict[str, dict] = {}
        self.outcomes: set[tuple] = set()
        for row in sorted(attempts, key=lambda row: row["attempt"]):
            if row["status"] == 200 and parse_object(row["body"]) is not None:
                self.answers.setdefault(row["url"], row)

    def get(
        self, kind: str, url: str, should_stop: Callable[[dict], bool] = lambda _: False
    ) -> list[dict]:
        records, visited_urls = [], set()
        while url and url not in visited_urls and not any(map(should_stop, records)):
            visited_urls.add(url)
            if not (response := self.answers.get(url)):
                self.outcomes.add((url, kind, False, 5, None))
                break
            page_records, next_url = parse_page(kind, json.loads(response["body"]))
            self.outcomes.add((url, kind, True, response["attempt"], len(page_records)))
            records, url = records + page_records, next_url
        return records

    def spans(self, chain: Chain, kind: str, head: int) -> list[tuple[int, int]]:
        heights = [
            int(row["url"].split("/")[-1])
            for row in self._attempts
            if row["kind"] == kind
        ]
        min_height_by_range_end = {
            chain.range_of(n) + chain.range_size - 1: n
            for n in sorted(heights, reverse=True)
        }
        return [
            (first, last)
            for last, first in min_height_by_range_end.items()
            if last + chain.range_size <= head
        ]

    def hedera_block(self, number: int) -> None:
        for block in self.get("block", f"/api/v1/blocks/{number}"):
            query = "timestamp=gte:{from}&timestamp=lte:{to}".format(
                **block["timestamp"]
            )
            url = f"/api/v1/transactions/?{query}&limit=100&order=asc"
            for transaction in self.get("block_transactions", url):
                if transaction["result"] == "SUCCESS":
                    self.hedera_details(transaction)

    def hedera_details(self, transaction: dict) -> None:
        timestamp = transaction["consensus_timestamp"]
        transaction_id = transaction["transaction_id"]
        name = transaction["name"]
        entity_id = transaction.get("entity_id")
        self.get("stateproof", f"/api/v1/transactions/{transaction_id}/stateproof")
        if name == names.SUBMIT_MESSAGE:
            self.get("message", f"/api/v1/topics/messages/{timestamp}")
        if name in names.EXECUTIONS:
            self.get("actions", f"/api/v1/contracts/results/{transaction_id}/actions")
        if entity_id and name in names.EXECUTIONS:
            self.get("result", f"/api/v1/contracts/{entity_id}/results/{timestamp}")
        if entity_id and name in names.TOKEN_CHANGES:
            self.get("token", f"/api/v1/tokens/{entity_id}/?timestamp={timestamp}")
        if entity_id and name in names.CONTRACT_LIFECYCLE:
            self.get(
                "contract", f"/api/v1/contracts/{entity_id}/?timestamp={timestamp}"
            )
        if entity_id and name in (*names.CONTRACT_LIFECYCLE, names.CONTRACT_CALL):
            self.get(
                "state", f"/api/v1/contracts/{entity_id}/state/?timestamp={timestamp}"
            )

    def stellar_span(self, first: int, last: int) -> None:
        for first_ledger in self.get("ledger", f"/ledgers/{first}"):
            url = f"/ledgers?cursor={first_ledger['paging_token']}&limit=200&order=asc"
            ledgers = self.get(
                "ledgers", url, lambda ledger: ledger["sequence"] >= last
            )
            if any(ledger["sequence"] >= last for ledger in ledgers):
                self.stellar_contents(
                    [
                        ledger
                        for ledger in [first_ledger, *ledgers]
                        if ledger["sequence"] <= last
                    ]
                )

    def stellar_contents(self, ledgers: list[dict]) -> None:
        for ledger in ledgers:
            path = f"/ledgers/{ledger['sequence']}"
            zero_fields = {name for name, value in ledger.items() if value == 0}
            if not zero_fields >= {
                "successful_transaction_count",
                "failed_transaction_count",
            }:
                self.get("transactions", f"{path}/transactions?&{LEDGER_QUERY}")
            if not zero_fields >= {"operation_count", "tx_set_operation_count"}:
                self.get("operations", f"{path}/operations?{LEDGER_QUERY}")
            if "operation_count" not in zero_fields:
                self.get("effects", f"{path}/effects?{LEDGER_QUERY}")
        paging_tokens = [int(ledger["paging_token"]) for ledger in ledgers]
        low = min(paging_tokens) - 1
        high = max(paging_tokens) + LEDGER_ID_STRIDE - 1
        for start_cursor, end_cursor in pairwise(
            low + i * (high - low) // 10 for i in range(11)
        ):
            url = f"/trades?cursor={start_cursor}&order=asc&limit=200"
            self.get(
                "trades",
                url,
                lambda trade, end=end_cursor: int(trade["paging_token"].split("-")[0])
                > end,
            )


@pytest.fixture
def session(data_dir) -> ReplaySession:
    return ReplaySession(
        pq.read_table(data_dir / "sf0.01" / "provider_responses.parquet").to_pylist()
    )


def test_replay_makes_same_requests_as_reference_client(
    spark, data_dir, output, session
):
    head = session.get("block_head", "/api/v1/blocks/?order=desc&limit=1", bool)[0][
        "number"
    ]
    for first, last in session.spans(HEDERA, "block", head):
        for number in range(first, last + 1):
            session.hedera_block(number)
    head = session.get("ledger_head", "/ledgers?order=desc&limit=1", bool)[0][
        "sequence"
    ]
    for first, last in session.spans(STELLAR, "ledger", head):
        session.stellar_span(first, last)

    actual_outcomes = to_sorted_tuples(
        live_api_ingest(spark, str(data_dir / "sf0.01"), output)
    )
    assert actual_outcomes == sorted(session.outcomes)
    assert not HBAR_BLOCKS.read(spark, f"{output}/landed_hedera").isEmpty()
    assert not XLM_LEDGERS.read(spark, f"{output}/landed_stellar").isEmpty()


def leaves(record: dict[str, Any], prefix: str = "") -> Iterator[tuple[str, str]]:
    json_types = {
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
        type(None): "null",
    }
    for name, value in record.items():
        if value and isinstance(value, dict):
            yield from leaves(value, f"{prefix}{name}.")
        else:
            yield prefix + name, json_types.get(type(value), "number")
