"""Executor-side HTTP client that handles requests, retries and pagination."""

import json
import re
import threading
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPConnection, HTTPException, HTTPSConnection
from itertools import islice
from typing import Any, NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa

from ledgermill.sources.paging import ENVELOPES, ORIGIN_PATTERN

_TIMEOUT_SECONDS = 60
_HEADERS = {"Accept": "application/json", "User-Agent": "ledgermill"}
_REQUEST_ERRORS = (OSError, HTTPException, UnicodeError)
# Maximum number of active scans per task. Each holds one page in memory at a time.
_MAX_OPEN_SCANS = 512


class Reply(NamedTuple):
    """The response to one attempt. Both fields are ``None`` if the provider did not respond."""

    status: int | None
    body: str | None


# Sends one request, given the full URL, the 1-based attempt number and the request row.
SendFn = Callable[[str, int, Mapping[str, Any]], Reply]


class ConnectionPool:
    """Sends GET requests to a single host, using one persistent connection per thread."""

    def __init__(self) -> None:
        self._by_thread: dict[int, HTTPConnection] = {}

    def get(self, url: str, attempt: int, request: Mapping[str, Any]) -> Reply:
        """Send a single GET request without retrying."""
        thread_id = threading.get_ident()
        url_parts = urlsplit(url)
        if thread_id not in self._by_thread:
            connection_cls = (
                HTTPSConnection if url_parts.scheme == "https" else HTTPConnection
            )
            self._by_thread[thread_id] = connection_cls(
                url_parts.netloc, timeout=_TIMEOUT_SECONDS
            )
        connection = self._by_thread[thread_id]
        try:
            connection.request("GET", re.sub(ORIGIN_PATTERN, "", url), headers=_HEADERS)
            response = connection.getresponse()
            return Reply(response.status, response.read().decode("utf-8", "replace"))
        except _REQUEST_ERRORS:
            self._by_thread.pop(thread_id).close()
            raise

    def close(self) -> None:
        """Close all connections."""
        for connection in self._by_thread.values():
            connection.close()


@dataclass
class _ScanState:
    request: Mapping[str, Any]
    url: str | None
    visited: set[str] = field(default_factory=set)


@dataclass(frozen=True)
class Client:
    """Fetches a partition of requests using ``lanes`` threads and logs every attempt.

    Each thread sleeps before every attempt and again after a failure, which limits it to one
    request per ``pause`` seconds. Requests use HTTP unless a custom ``send`` function is given.
    """

    address: str
    send: SendFn | None
    lanes: int
    pause: float
    attempts: int
    log_schema: pa.Schema

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_scans = (
            _ScanState(request, request["url"])
            for batch in batches
            for request in batch.to_pylist()
        )
        scans: list[_ScanState] = []
        with closing(ConnectionPool()) as connections, ThreadPoolExecutor(
            self.lanes
        ) as pool:
            fetch_page = partial(self._fetch_page, self.send or connections.get)
            map_fn = pool.map if self.lanes > 1 else map
            while scans := scans + list(
                islice(pending_scans, _MAX_OPEN_SCANS - len(scans))
            ):
                log_rows = [row for rows in map_fn(fetch_page, scans) for row in rows]
                yield pa.RecordBatch.from_pylist(log_rows, self.log_schema)
                scans = [scan for scan in scans if scan.url]

    def _fetch_page(self, send: SendFn, scan: _ScanState) -> list[dict[str, Any]]:
        """Fetch the current page with retries, advance the scan and return the attempt log."""
        url, scan.url = scan.url, None
        scan.visited.add(url)
        log_rows = []
        for attempt in range(1, self.attempts + 1):
            self._wait()
            status, body = self._attempt(send, url, attempt, scan.request)
            document = parse_object(body) if status == 200 else None
            outcome = {"url": url, "try_no": attempt, "status": status, "body": body}
            outcome |= {
                "answered": document is not None,
                "fetched_at": datetime.now(UTC),
            }
            log_rows.append({**scan.request, **outcome})
            if document is not None:
                next_url = _next_url(document, scan.request)
                scan.url = None if next_url in scan.visited else next_url
                break
            self._wait()
        return log_rows

    def _attempt(
        self, send: SendFn, url: str, number: int, request: Mapping[str, Any]
    ) -> Reply:
        # Links come from the provider, and appending anything but a path could change the host.
        if self.address and not url.startswith("/"):
            return Reply(None, None)
        try:
            return send(self.address + url, number, request)
        except _REQUEST_ERRORS:
            return Reply(None, None)

    def _wait(self) -> None:
        if self.pause:
            time.sleep(self.pause)


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def parse_object(body: str | None) -> dict[str, Any] | None:
    """Parse ``body``, returning ``None`` unless it is a single valid JSON object."""
    try:
        document = json.loads(body or "", parse_constant=_reject_json_constant)
    except (ValueError, RecursionError):
        return None
    return document if isinstance(document, dict) else None


def _next_url(document: dict[str, Any], request: Mapping[str, Any]) -> str | None:
    envelope = ENVELOPES.get(request["kind"])
    if envelope is None or not request["follow_links"]:
        return None
    records = _get_at_path(document, envelope.records)
    if envelope.stop and request["bound"] is not None and isinstance(records, list):
        cursors = (
            str(_get_at_path(record, envelope.stop.field)).partition("-")[0]
            for record in records
        )
        limit = request["bound"] + envelope.stop.beyond
        if any(cursor.isdecimal() and int(cursor) >= limit for cursor in cursors):
            return None
    next_link = _get_at_path(document, envelope.next_link)
    return re.sub(ORIGIN_PATTERN, "", next_link) if isinstance(next_link, str) else None


def _get_at_path(value: Any, path: str) -> Any:
    for name in path.split("."):
        value = value.get(name) if isinstance(value, dict) else None
    return value
