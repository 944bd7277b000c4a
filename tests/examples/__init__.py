"""Small synthetic inputs for each job, with hand-computed expected results.

Each example exercises the job's handling of ties, nulls, duplicates and boundaries, so it fails if
any of those rules is inverted.
"""

from datetime import date, timedelta
from typing import NamedTuple

from tests.samples import Row


class Example(NamedTuple):
    """Expected values of the space-separated ``columns`` when ``job`` runs on ``tables``.

    Only rows matching the SQL predicate ``among`` are compared.
    """

    job: str
    tables: dict[str, list[Row]]
    columns: str
    expected: list[tuple]
    among: str = "true"


def january(day: int) -> date:
    """Return the date for a day number, where day 1 is 2024-01-01."""
    return date(2023, 12, 31) + timedelta(day)
