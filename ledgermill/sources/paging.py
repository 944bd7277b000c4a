"""Response envelopes and pagination rules for the providers' list endpoints."""

from dataclasses import dataclass

# One provider returns absolute links. Requests are logged by path and query only, so that every
# page is fetched from the configured address.
ORIGIN_PATTERN = r"^https?://[^/]*"


@dataclass(frozen=True)
class StopCondition:
    """Stops pagination once any record's ``field`` is at least the scan's bound plus ``beyond``."""

    reason: str
    field: str
    beyond: int


@dataclass(frozen=True)
class Envelope:
    """Dotted paths to a page's record array and next link, with an optional stop condition."""

    records: str
    next_link: str
    stop: StopCondition | None = None


# Heights are unique, so reaching the target is enough. A cursor value can span multiple pages.
TARGET_HEIGHT = StopCondition("target_height", field="sequence", beyond=0)
CURSOR_BOUND = StopCondition("cursor_bound", field="paging_token", beyond=1)

_STELLAR_LIST_ENVELOPE = Envelope("_embedded.records", "_links.next.href", CURSOR_BOUND)

# Keyed by request kind. All other kinds return a single document.
ENVELOPES = {
    "block_head": Envelope("blocks", "links.next"),
    "ledger_head": Envelope("_embedded.records", "_links.next.href"),
    "block_transactions": Envelope("transactions", "links.next"),
    "actions": Envelope("actions", "links.next"),
    "state": Envelope("state", "links.next"),
    "ledgers": Envelope("_embedded.records", "_links.next.href", TARGET_HEIGHT),
    "transactions": _STELLAR_LIST_ENVELOPE,
    "operations": _STELLAR_LIST_ENVELOPE,
    "effects": _STELLAR_LIST_ENVELOPE,
    "trades": _STELLAR_LIST_ENVELOPE,
}
