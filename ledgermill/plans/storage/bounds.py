"""Derive scan bounds and write split points from the heights in a run."""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from ledgermill.chains import Chain
from ledgermill.sinks.ranges import RANGE

type Span = tuple[Any, Any]

_MAX_SPANS = 16
_ROWS_PER_TASK = 1_000_000


class Extent(NamedTuple):
    """The minimum and maximum position in a range, and its estimated row count."""

    range_start: int
    low: Any
    high: Any
    rows: int


def collect_extents(
    heights: DataFrame, low_col: str, high_col: str, count_col: str | None = None
) -> list[Extent]:
    """Collect range extents in ascending order. Each height counts as 1 + ``count_col`` rows."""
    row_count = F.sum(greatest(col(count_col) + 1, lit(1))) if count_col else count("*")
    range_stats = heights.groupBy(RANGE).agg(F.min(low_col), F.max(high_col), row_count)
    return sorted(
        Extent(*row) for row in range_stats.collect() if None not in tuple(row)
    )


def merge_extents(extents: list[Extent], chain: Chain) -> list[Span]:
    """Merge the extents of consecutive ranges into ``(min, max)`` position spans.

    A late-arriving height then adds only nearby rows to a scan, not all later history. If there
    would be more than ``_MAX_SPANS`` spans, the closest ones are merged.
    """
    gaps = [
        (b.range_start - a.range_start, index)
        for index, (a, b) in enumerate(pairwise(extents), 1)
    ]
    largest_gaps = sorted(gaps, reverse=True)[: _MAX_SPANS - 1]
    split_indices = sorted(
        {
            0,
            len(extents),
            *(index for gap, index in largest_gaps if gap > chain.range_size),
        }
    )
    groups = (extents[start:stop] for start, stop in pairwise(split_indices))
    return [
        (min(extent.low for extent in group), max(extent.high for extent in group))
        for group in groups
    ]


def compute_split_points(
    extents: list[Extent], cores: int, to_int: Callable[[Any], int] = int
) -> list[int]:
    """Compute split points that balance rows across tasks, subdividing only oversized ranges."""
    total_rows = sum(extent.rows for extent in extents)
    target_rows = min(_ROWS_PER_TASK, total_rows / cores)
    split_points = []
    task_rows = 0
    for extent in extents:
        low, high = to_int(extent.low), to_int(extent.high)
        if task_rows and task_rows + extent.rows > target_rows:
            split_points.append(low)
            task_rows = 0
        num_tasks = -(-extent.rows // _ROWS_PER_TASK)
        split_points += [
            low + (high - low) * index // num_tasks for index in range(1, num_tasks)
        ]
        task_rows += extent.rows
    return sorted(set(split_points))


def in_spans(column: str, spans: Iterable[Span]) -> Column:
    """Return a predicate that checks whether a column is within any of the inclusive spans."""
    return reduce(or_, (col(column).between(*span) for span in spans), lit(False))


def to_text_spans(spans: Iterable[Span]) -> Iterator[Span]:
    """Convert numeric spans to lexicographic spans of decimal strings, one per digit count."""
    for first, last in spans:
        for digits in range(len(str(max(first, 0))), len(str(last)) + 1):
            yield str(max(first, 10**digits // 10)), str(min(last, 10**digits - 1))
