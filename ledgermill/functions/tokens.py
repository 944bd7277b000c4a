"""Stellar paging tokens: a 64-bit id (ledger in the high 32 bits) with an optional ``-order``."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftright, split_part, substring_index

from ledgermill.functions.columns import ColumnOrName

_LEDGER_BITS = 32
LEDGER_STRIDE = 2**_LEDGER_BITS


def parse_paging_token(paging_token: ColumnOrName) -> Column:
    """Parse the id before the dash as an exact 64-bit integer."""
    return substring_index(paging_token, "-", 1).try_cast("bigint")


def token_order(paging_token: ColumnOrName) -> Column:
    """Parse the suffix after the dash, which orders an operation's trades; null if absent."""
    return split_part(paging_token, lit("-"), lit(2)).try_cast("int")


def token_to_ledger_sequence(token: ColumnOrName) -> Column:
    """Extract the ledger sequence from a parsed paging token."""
    return shiftright(token, _LEDGER_BITS)
