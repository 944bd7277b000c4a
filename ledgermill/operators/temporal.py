"""Temporal joins: point-in-interval, as-of snapshot, and as-of state of multiple items.

Timestamps are 64-bit nanoseconds. Each join is expressed as an equi-join, because Spark would plan
a pure inequality condition as a nested loop join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    sequence,
    shiftright,
    struct,
    when,
)

from ledgermill.functions.columns import integer_divide
from ledgermill.functions.times import nanos_to_epoch_minute
from ledgermill.operators.keys import skew_safe_join, deduplicate_by_key
from ledgermill.operators.sequences import explode_range
from ledgermill.operators.windows import (
    SplitWindow,
    group_sum,
    lead,
    running_max,
    sum_preceding,
)
from ledgermill.workspace import materialize

# Cell widths of the interval join's grids, as powers of two. The finest is about two seconds.
_GRID_BITS = range(31, 63, 5)
_CELLS_PER_INTERVAL = 2**_GRID_BITS.step

# Number of consecutive requests for an entity that share one shuffled copy of its state.
_REQUESTS_PER_CHUNK = 64


def interval_join(
    points: DataFrame, intervals: DataFrame, at: str, start: str, end: str
) -> DataFrame:
    """Join each point to the intervals that contain it, inclusive of both bounds.

    Each interval is binned on the finest grid that covers it in at most about 32 cells, so it can
    have any length. Each point probes one cell of every grid in use around its timestamp. If all
    intervals are short, only one grid is used and no point is shuffled twice.
    """
    gridded = intervals.withColumn("_grid", _select_finest_grid(col(end) - col(start)))
    gridded = gridded.filter(col(start) <= col(end))
    cells = gridded.withColumn("_cell", explode(sequence(_cell(start), _cell(end))))

    extents = gridded.groupBy("_grid").agg(
        F.min(start).alias("_from"), F.max(end).alias("_to")
    )
    active_grids = extents.agg(collect_list(struct("_grid", "_from", "_to"))).scalar()
    probes = (
        points.withColumn("_grids", active_grids)
        .select(*points.columns, inline("_grids"))
        .filter(col(at).between(col("_from"), col("_to")))
        .withColumn("_cell", _cell(at))
    )
    return (
        probes.join(cells, ["_grid", "_cell"])
        .filter(col(at).between(col(start), col(end)))
        .select(*points.columns, *intervals.columns)
    )


def _select_finest_grid(duration: Column) -> Column:
    candidates = (
        when(shiftright(duration, bits) < _CELLS_PER_INTERVAL, bits)
        for bits in _GRID_BITS
    )
    return coalesce(*candidates)


def _cell(time_col: str) -> Column:
    return call_function("shiftright", col(time_col), col("_grid"))


def snapshot_as_of(
    requests: DataFrame,
    versions: DataFrame,
    by: str,
    at: str,
    valid_from: str,
    how: str = "inner",
) -> DataFrame:
    """Join each request to its entity's latest version at or before the request time.

    Versions with the same entity and ``valid_from`` are treated as duplicates. Requests that
    precede every version are dropped unless ``how`` is left. Only the version timestamps are
    sorted; the other columns are joined afterwards from a single version, so nulls are never
    forward-filled from an older one.
    """
    timeline = requests.withColumn("_is_request", lit(True)).unionByName(
        versions.select(
            by, col(valid_from).alias(at), col(valid_from).alias("_version")
        ),
        allowMissingColumns=True,
    )
    window = SplitWindow([by], [at], nanos_to_epoch_minute(at))
    resolved = window.apply(timeline, **{valid_from: running_max("_version")})
    resolved = resolved.filter(col("_is_request")).select(*requests.columns, valid_from)
    return skew_safe_join(
        resolved, deduplicate_by_key(versions, [valid_from, by]), [by, valid_from], how
    )


def state_as_of(
    requests: DataFrame, writes: DataFrame, by: str, item: str, at: str, written_at: str
) -> DataFrame:
    """Join each request to the latest write of each of its entity's items as of the request time.

    ``writes`` has one row per entity, ``item`` and ``written_at``. Each entity's requests are
    ranked by time, which maps each write to the range of ranks it is visible to. Ranges are joined
    to requests in chunks of consecutive ranks, so the cost scales with the output size and a skewed
    entity is distributed across as many tasks as it has chunks.
    """
    timeline = requests.withColumns(
        {"_time": col(at), "_requests": lit(1)}
    ).unionByName(
        writes.withColumns({"_time": col(written_at), "_requests": lit(0)}),
        allowMissingColumns=True,
    )
    entity_window = SplitWindow(
        [by], ["_time", "_requests"], nanos_to_epoch_minute("_time")
    )
    ranked = materialize(
        entity_window.apply(
            timeline, _rank=sum_preceding("_requests"), _total=group_sum("_requests")
        )
    )

    item_window = SplitWindow([by, item], ["_time"], nanos_to_epoch_minute("_time"))
    last_rank = coalesce("_overwritten", "_total") - 1
    rank_ranges = (
        item_window.apply(
            ranked.filter(col("_requests") == 0), _overwritten=lead("_rank")
        )
        .select(*writes.columns, col("_rank").alias("_first"), last_rank.alias("_last"))
        .filter(col("_first") <= col("_last"))
    )
    return (
        ranked.filter(col("_requests") == 1)
        .select(*requests.columns, "_rank", _chunk("_rank").alias("_chunk"))
        .join(
            explode_range(rank_ranges, "_chunk", _chunk("_first"), _chunk("_last")),
            [by, "_chunk"],
        )
        .filter(col("_rank").between(col("_first"), col("_last")))
        .drop("_chunk", "_rank", "_first", "_last")
    )


def _chunk(rank_col: str) -> Column:
    return integer_divide(rank_col, _REQUESTS_PER_CHUNK)
