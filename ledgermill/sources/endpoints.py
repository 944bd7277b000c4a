"""Provider API endpoints by request kind."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit

from ledgermill.chains import HEDERA, STELLAR
from ledgermill.functions.columns import ColumnOrName, as_column

# Path and query template for each request kind; each "{}" is a placeholder for one value.
ENDPOINTS = {
    HEDERA: {
        "block_head": "/api/v1/blocks/?order=desc&limit=1",
        "block": "/api/v1/blocks/{}",
        "block_transactions": (
            "/api/v1/transactions/?timestamp=gte:{}&timestamp=lte:{}&limit=100&order=asc"
        ),
        "message": "/api/v1/topics/messages/{}",
        "token": "/api/v1/tokens/{}/?timestamp={}",
        "contract": "/api/v1/contracts/{}/?timestamp={}",
        "state": "/api/v1/contracts/{}/state/?timestamp={}",
        "result": "/api/v1/contracts/{}/results/{}",
        "actions": "/api/v1/contracts/results/{}/actions",
        "stateproof": "/api/v1/transactions/{}/stateproof",
    },
    STELLAR: {
        "ledger_head": "/ledgers?order=desc&limit=1",
        "ledger": "/ledgers/{}",
        "ledgers": "/ledgers?cursor={}&limit=200&order=asc",
        "transactions": "/ledgers/{}/transactions?&order=asc&limit=200&include_failed=true",
        "operations": "/ledgers/{}/operations?order=asc&limit=200&include_failed=true",
        "effects": "/ledgers/{}/effects?order=asc&limit=200&include_failed=true",
        "trades": "/trades?cursor={}&order=asc&limit=200",
    },
}

# These kinds are requested by transaction ID, which can appear in multiple ranges.
SHARED_KINDS = frozenset({"actions", "stateproof"})

_TEMPLATES = ENDPOINTS[HEDERA] | ENDPOINTS[STELLAR]


def url_pattern(kind: str) -> str:
    """Return a regex matching the URLs of a request kind, with a capture group per placeholder."""
    return (
        r"\A" + "([^/?&]+)".join(map(re.escape, _TEMPLATES[kind].split("{}"))) + r"\z"
    )


def url_for(kind: str, *values: ColumnOrName) -> Column:
    """Build a request URL from its template. The result is null if any value is null."""
    prefix, *suffixes = _TEMPLATES[kind].split("{}")
    parts = [lit(prefix)]
    for value, suffix in zip(values, suffixes, strict=True):
        parts += [as_column(value).cast("string"), lit(suffix)]
    return concat(*parts)
