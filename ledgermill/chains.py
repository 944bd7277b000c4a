"""Network definitions and the partitioning of their heights into ranges."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod

from ledgermill.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True)
class Network:
    """A network's labels in metric tables and the decimal places of its fee token."""

    name: str
    slug: str
    fee_token: str
    fee_decimals: int


@dataclass(frozen=True)
class Chain(Network):
    """A network that is ingested by height. Data is stored and reprocessed in whole ranges."""

    first_height: int
    range_size: int

    def range_start(self, height: ColumnOrName) -> Column:
        """Return the first height of the range containing ``height``."""
        height = as_column(height)
        return height - pmod(height - self.first_height, lit(self.range_size))

    def range_of(self, height: int) -> int:
        """Compute ``range_start`` for a Python integer."""
        return height - (height - self.first_height) % self.range_size

    def range_end(self, range_start: ColumnOrName) -> Column:
        """Return the last height of a range."""
        return as_column(range_start) + (self.range_size - 1)

    def last_due(self, head: ColumnOrName) -> Column:
        """Return the end of the last range that is due (at least a full range behind the head)."""
        return self.range_start(as_column(head) - (self.range_size - 1)) - 1

    def is_due(self, height: ColumnOrName, head: ColumnOrName) -> Column:
        """Return whether the range containing ``height`` is due for ingestion."""
        return as_column(height) <= self.last_due(head)

    def whole_ranges(
        self, first: int | None, last: int | None
    ) -> tuple[int | None, int | None]:
        """Expand an inclusive height interval to align with range boundaries."""
        if first is not None and last is not None and first > last:
            raise ValueError(
                f"The first height {first} is above the last height {last}."
            )
        return (
            None if first is None else self.range_of(first),
            None if last is None else self.range_of(last) + self.range_size - 1,
        )


# A range covers about an hour on either chain. Stellar providers do not serve ledger 1.
XRP = Network("XRP", "xrp", "XRP", fee_decimals=6)
HEDERA = Chain(
    "Hedera", "hedera", "HBAR", fee_decimals=8, first_height=0, range_size=3600
)
STELLAR = Chain(
    "Stellar", "stellar", "XLM", fee_decimals=7, first_height=2, range_size=720
)
