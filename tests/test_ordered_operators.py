"""Check split windows, temporal joins and graph traversals against brute-force implementations."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, lead, row_number, shiftright, zeroifnull

from ledgermill.operators import windows
from ledgermill.operators.links import find_roots, follow_links
from ledgermill.operators.temporal import interval_join, snapshot_as_of, state_as_of
from tests.support import create_df, to_sorted_tuples

NANOS_PER_MINUTE = 60 * 10**9


@pytest.fixture(params=[1, 2])
def rng(request):
    return random.Random(request.param)


def generate_skewed_key(rng):
    return "hot" if rng.random() < 0.6 else rng.choice("abcde")


def generate_clustered_timestamp(rng):
    """Return a timestamp within a few nanoseconds of a minute boundary, with frequent ties."""
    return rng.choice([1, 2, 3, 50, 51, 9000]) * NANOS_PER_MINUTE + rng.randint(-6, 6)


def test_split_window_matches_native_window(spark, rng):
    data = [
        (generate_skewed_key(rng), t, rng.choice([None, 1, 5, 9]))
        for t in rng.sample(range(900), 300)
    ]
    df = create_df(spark, "key string, time bigint, value bigint", data)
    actual_df = windows.SplitWindow(["key"], ["time"], shiftright("time", 4)).apply(
        df,
        number=windows.row_number(),
        previous=windows.lag("value"),
        following=windows.lead("value"),
        before=windows.sum_preceding("value"),
        total=windows.group_sum("value"),
        highest=windows.running_max("value"),
    )
    window_spec = Window.partitionBy("key").orderBy("time")
    expected_df = df.select(
        "*",
        row_number().over(window_spec),
        lag("value").over(window_spec),
        lead("value").over(window_spec),
        zeroifnull(
            F.sum("value").over(window_spec.rowsBetween(Window.unboundedPreceding, -1))
        ),
        F.sum("value").over(Window.partitionBy("key")),
        F.max("value").over(window_spec),
    )
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(expected_df)


def test_interval_join_has_exact_inclusive_bounds_for_any_length(spark, rng):
    starts = [rng.randrange(1, 2**61) for _ in range(62)]
    intervals = [(start, start + 2**bits - 1) for bits, start in enumerate(starts)]
    intervals += [(0, 2**63 - 2), (9, 8)]
    points = sorted(
        {
            bound + offset
            for interval in intervals
            for bound in interval
            for offset in (-1, 0, 1)
        }
    )
    joined_df = interval_join(
        create_df(spark, "at bigint", [(point,) for point in [*points, None]]),
        create_df(spark, "start bigint, end bigint", [*intervals, (None, 5)]),
        "at",
        "start",
        "end",
    )
    assert to_sorted_tuples(joined_df) == sorted(
        (p, a, b) for p in points for a, b in intervals if a <= p <= b
    )


def test_snapshot_as_of_returns_latest_version_including_nulls(spark, rng):
    versions = {
        (generate_skewed_key(rng), generate_clustered_timestamp(rng)): rng.choice(
            [None, "x"]
        )
        for _ in range(25)
    }
    requests = [
        (i, generate_skewed_key(rng), generate_clustered_timestamp(rng))
        for i in range(200)
    ]
    version_rows = [(*version, memo) for version, memo in versions.items()]
    snapshots_df = snapshot_as_of(
        create_df(spark, "id int, key string, at bigint", requests),
        create_df(spark, "key string, since bigint, memo string", version_rows),
        by="key",
        at="at",
        valid_from="since",
    )
    expected = []
    for request_id, key, as_of in requests:
        if version_times := [
            valid_from
            for entity, valid_from in versions
            if entity == key and valid_from <= as_of
        ]:
            expected.append(
                (request_id, max(version_times), versions[key, max(version_times)])
            )
    assert to_sorted_tuples(snapshots_df, "id", "since", "memo") == expected


def test_state_as_of_returns_latest_write_per_item(spark, rng):
    writes = {
        (generate_skewed_key(rng), rng.randrange(6), generate_clustered_timestamp(rng))
        for _ in range(80)
    }
    requests = [
        (i, generate_skewed_key(rng), generate_clustered_timestamp(rng))
        for i in range(400)
    ]
    states_df = state_as_of(
        create_df(spark, "id int, key string, at bigint", requests),
        create_df(spark, "key string, slot int, written bigint", writes),
        by="key",
        item="slot",
        at="at",
        written_at="written",
    )
    latest_writes = {
        (request_id, slot): written_at
        for request_id, key, as_of in requests
        for entity, slot, written_at in sorted(writes)
        if entity == key and written_at <= as_of
    }
    assert to_sorted_tuples(states_df, "id", "slot", "written") == sorted(
        (*k, v) for k, v in latest_writes.items()
    )


def test_follow_links_handles_long_chains_cycles_merges_and_limits(spark, rng):
    links = {
        n: (rng.choice([None, *range(22)]), rng.choice([None, 1, 2, 3]))
        for n in range(20)
    }
    links |= {n: (n + 1, n) for n in range(100, 140)}
    starts = [(n, n, rng.choice([None, 3])) for n in range(22)] + [
        (98, 100, None),
        (99, 100, 121),
    ]
    walks_df = follow_links(
        create_df(spark, "walk int, node int, limit bigint", starts),
        create_df(
            spark,
            "node int, successor int, mark bigint",
            [(n, *v) for n, v in links.items()],
        ),
    )
    expected = []
    for walk_id, node, limit in starts:
        visited = []
        while node is not None and node not in visited:
            visited.append(node)
            node, mark = links.get(node, (None, None))
            if None not in (mark, limit) and mark >= limit:
                break
        expected += [
            (walk_id, step, visited_node) for step, visited_node in enumerate(visited)
        ]
    assert to_sorted_tuples(walks_df, "walk", "step", "node") == expected


def test_find_roots_handles_arbitrary_depth(spark, rng):
    parents = {n: n - 1 if n < 40 else rng.randrange(-3, n) for n in range(120)}
    edges = [(node, parent, parent < 0) for node, parent in parents.items()]
    roots_df = find_roots(
        create_df(spark, "node int, parent int, parent_is_root boolean", edges)
    )

    def find_root_and_depth(node, depth=0):
        return (
            (node, depth) if node < 0 else find_root_and_depth(parents[node], depth + 1)
        )

    assert to_sorted_tuples(roots_df, "node", "root", "depth") == [
        (node, *find_root_and_depth(node)) for node in parents
    ]
