"""Builders for small landed tables. All accounts, hashes and bodies are synthetic test data."""

import json
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgermill.sources import landed

type Row = dict[str, Any]

TABLES = {t.name: t for t in vars(landed).values() if isinstance(t, landed.LandedTable)}

BASE_EPOCH_SECONDS = 1704067200
SECONDS_PER_DAY = 86400
LEDGER_ID_STRIDE = 2**32


def write_tables(directory: Path, **tables: list[Row]) -> str:
    """Append a file to each given table and create the rest empty. Missing fields are null."""
    for name, table in TABLES.items():
        path = directory / f"{name}.parquet"
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            schema = to_arrow_schema(StructType.fromDDL(table.schema))
            arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
            pq.write_table(
                arrow_table, path / f"delivery-{len(list(path.iterdir()))}.parquet"
            )
    return str(directory)


def xrp(
    day: int,
    account: str | None,
    kind: str | None = "Payment",
    won: bool = True,
    load: int = 1,
    **fields: Any,
) -> Row:
    """Build an XRP transaction at 23:30 UTC on the given day of January 2024."""
    return {
        "hash": "H",
        "close_time_human": f"2024-Jan-{day:02} 23:30:00.000000000 UTC",
        "account": account,
        "transaction_type": kind,
        "fee": 10,
        "meta_data": json.dumps(
            {"TransactionResult": "tesSUCCESS" if won else "tecKILLED"}
        ),
        "load_no": load,
    } | fields


def make_consensus_timestamp(seconds: int, nanos: int = 0) -> str:
    """Return a consensus timestamp at the given offset from the start of 2024."""
    return f"{BASE_EPOCH_SECONDS + seconds}.{nanos:09}"


def make_iso_timestamp(seconds: int) -> str:
    """Return an ISO 8601 timestamp at the given offset from the start of 2024."""
    return datetime.fromtimestamp(BASE_EPOCH_SECONDS + seconds, UTC).strftime(
        "%Y-%m-%dT%H:%M:%SZ"
    )


def block(
    number: int, start: str | None = None, end: str | None = None, **fields: Any
) -> Row:
    """Build a Hedera block. By default it spans one second, ``number`` seconds into 2024."""
    return {
        "number": number,
        "timestamp": {
            "from": start or make_consensus_timestamp(number),
            "to": end or make_consensus_timestamp(number, 999_999_999),
        },
        "count": 1,
        "hash": f"b{number}",
        "previous_hash": f"b{number - 1}",
    } | fields


def hbar(
    timestamp: str,
    name: str = "CRYPTOTRANSFER",
    entity_id: str | None = None,
    **fields: Any,
) -> Row:
    """Build a successful Hedera transaction."""
    return {
        "consensus_timestamp": timestamp,
        "transaction_id": f"0.0.7-{timestamp.replace('.', '-')}",
        "name": name,
        "result": "SUCCESS",
        "entity_id": entity_id,
        "node": "0.0.3",
        "charged_tx_fee": 5,
        "nonce": 0,
        "scheduled": False,
    } | fields


def write(contract_id: str | None, slot: str | None, value: str | None) -> Row:
    """Build a contract storage change. A null value represents a read with no write."""
    return {
        "contract_id": contract_id,
        "slot": slot,
        "value_read": "r",
        "value_written": value,
    }


def ledger(
    sequence: int, counts: tuple[int | None, ...] = (1, 1, 1, 1), **fields: Any
) -> Row:
    """Build a Stellar ledger. ``counts`` is (successful txs, failed txs, applied ops, all ops)."""
    return {
        "sequence": sequence,
        "paging_token": str(sequence * LEDGER_ID_STRIDE),
        "hash": f"l{sequence}",
        "prev_hash": f"l{sequence - 1}",
        "closed_at": make_iso_timestamp(sequence),
        "successful_transaction_count": counts[0],
        "failed_transaction_count": counts[1],
        "operation_count": counts[2],
        "tx_set_operation_count": counts[3],
    } | fields


def make_xlm_transaction(sequence: int, offset: int = 4096, **fields: Any) -> Row:
    """Build a successful Stellar transaction."""
    return {
        "paging_token": str(sequence * LEDGER_ID_STRIDE + offset),
        "id": f"t{sequence}.{offset}",
        "ledger": sequence,
        "created_at": make_iso_timestamp(sequence),
        "successful": True,
        "source_account": "GA",
        "fee_charged": 100,
    } | fields


def operation(
    sequence: int, offset: int = 4097, kind: str = "payment", **fields: Any
) -> Row:
    """Build an applied Stellar operation."""
    return {
        "paging_token": str(sequence * LEDGER_ID_STRIDE + offset),
        "transaction_hash": "t",
        "transaction_successful": True,
        "type": kind,
        "type_i": 1,
        "source_account": "GA",
        "created_at": make_iso_timestamp(sequence),
    } | fields


def make_trade(
    sequence: int, order: int, fetched_for: int, offset: int = 4097, **fields: Any
) -> Row:
    """Build a Stellar trade as returned by a single scan."""
    return {
        "paging_token": f"{sequence * LEDGER_ID_STRIDE + offset}-{order}",
        "fetched_for": fetched_for,
        "ledger_close_time": make_iso_timestamp(sequence),
        "base_amount": "1.0000000",
        "base_asset_type": "native",
        "counter_amount": "2.5000000",
        "counter_asset_type": "credit_alphanum4",
        "counter_asset_code": "USD",
        "price": {"n": 5 + order, "d": 2},
    } | fields


def make_response(
    url: str, kind: str, body: Any, attempt: int = 1, status: int | None = 200
) -> Row:
    """Build the response row for one attempt. The body is JSON-encoded unless a string or None."""
    return {
        "url": url,
        "attempt": attempt,
        "kind": kind,
        "status": status,
        "body": (
            body if body is None or isinstance(body, str) else to_compact_json(body)
        ),
        "fetched_at": datetime.fromtimestamp(BASE_EPOCH_SECONDS, UTC),
    }


def to_compact_json(document: Any) -> str:
    """Serialize to JSON without whitespace after separators."""
    return json.dumps(document, separators=(",", ":"))


def message(timestamp: str, payload: str = "aGk=", **attempt: Any) -> Row:
    """Build the response row for a topic message request."""
    body = attempt.pop(
        "body",
        {"consensus_timestamp": timestamp, "message": payload, "sequence_number": 1},
    )
    return make_response(
        f"/api/v1/topics/messages/{timestamp}", "message", body, **attempt
    )


def make_actions_url(transaction_id: str, after_index: int | None = None) -> str:
    """Return the URL of a call trace page, defaulting to the first page."""
    query = "" if after_index is None else f"?index=gt:{after_index}"
    return f"/api/v1/contracts/results/{transaction_id}/actions{query}"


def make_actions_response(
    url: str, indexes: list[int], next_url: str | None = None, **attempt: Any
) -> Row:
    """Build the response row for a call trace page."""
    actions = [
        {
            "index": i,
            "timestamp": make_consensus_timestamp(3),
            "call_operation_type": "CALL",
        }
        for i in indexes
    ]
    return make_response(
        url, "actions", {"actions": actions, "links": {"next": next_url}}, **attempt
    )


def make_effects_url(sequence: int, cursor: int | None = None) -> str:
    """Return the URL of a page of ledger effects, defaulting to the first page."""
    cursor_param = "" if cursor is None else f"cursor={cursor}&"
    return f"/ledgers/{sequence}/effects?{cursor_param}order=asc&limit=200&include_failed=true"


def make_stellar_page(records: list[Row], next_url: str | None) -> Row:
    """Wrap records in Stellar's paginated response envelope."""
    return {"_links": {"next": {"href": next_url}}, "_embedded": {"records": records}}


def make_effects_response(
    url: str, records: list[Row], next_url: str | None = None, **attempt: Any
) -> Row:
    """Build the response row for a page of effects."""
    return make_response(
        url, "effects", make_stellar_page(records, next_url), **attempt
    )
