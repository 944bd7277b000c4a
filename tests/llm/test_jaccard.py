"""Tests for the Jaccard join and connected components against brute-force references."""

import random
from collections import Counter
from collections.abc import Iterable
from itertools import combinations, pairwise

import pytest

from ledgermill.llm.components import connected_components
from ledgermill.llm.jaccard import JaccardJoin, drop_near_duplicates
from ledgermill.llm.queries import near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    fail_first_task_attempt,
    generate_text,
    read_generated_rows,
    with_conflicting_columns,
)
from tests.support import create_df, to_sorted_tuples


def shingles(text: str | None, n: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - n + 1, bool(words)))
    return frozenset(tuple(words[start : start + n]) for start in starts)


def links(shingle_sets: list[frozenset], percent: int) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (a, b)
        for (a, x), (b, y) in pairs
        if x and 100 * len(x & y) >= percent * len(x | y)
    ]


def least_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(component_ids[endpoint] for endpoint in edge)
        if low != high:
            component_ids = {
                node: low if label == high else label
                for node, label in component_ids.items()
            }
    return component_ids


def expected_groups(
    texts: list[str | None], n: int, percent: int
) -> list[tuple[int, int, int]]:
    shingle_sets = [shingles(text, n) for text in texts]
    component_ids = least_reachable(
        range(len(shingle_sets)), links(shingle_sets, percent)
    )
    return [
        (doc_id, len(shingle_set), component_ids[doc_id])
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]


def generate_near_duplicates(seed: int) -> list[str | None]:
    """Generate near-duplicate clusters through small edits to earlier texts, plus edge cases."""
    rng, texts = random.Random(seed), []
    for cluster in range(6):
        variants = [generate_text(cluster, 12 + 20 * cluster, vocabulary=40).split()]
        for _ in range(30):
            words = list(rng.choice(variants))
            for _ in range(rng.randrange(4)):
                position = rng.randrange(len(words))
                words[position : position + rng.randrange(2)] = [
                    f"W{rng.randrange(60)}"
                ] * rng.randrange(2)
            variants.append(words)
        texts += [rng.choice([" ", "\n", " \t"]).join(words) for words in variants]
    texts += 2 * EDGE_CASE_TEXTS
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (2, 70)])
def test_groups_and_pairs_match_brute_force(spark, n, percent):
    texts = generate_near_duplicates(n)
    join = JaccardJoin(documents(spark, texts), n, percent / 100, tile=4)
    assert to_sorted_tuples(join.groups()) == expected_groups(texts, n, percent)

    shingle_sets = [shingles(text, n) for text in texts]
    canonical_ids = [shingle_sets.index(shingle_set) for shingle_set in shingle_sets]
    assert to_sorted_tuples(join.copies()) == sorted(
        (a, b) for b, a in enumerate(canonical_ids) if a < b and shingle_sets[a]
    )
    expected_pairs = [
        (a, b)
        for a, b in links(shingle_sets, percent)
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]
    assert to_sorted_tuples(join.pairs(), "a", "b") == expected_pairs
    degrees = Counter(
        endpoint for edge in links(shingle_sets, percent) for endpoint in edge
    )
    assert to_sorted_tuples(join.link_counts()) == [
        (doc_id, degrees[doc_id]) for doc_id in range(len(texts))
    ]


def test_duplicate_rows_and_null_ids_add_no_links(spark):
    text = generate_text(1, 30)
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (2, text),
        (None, text),
        (3, None),
        (4, None),
    ]
    counts_df = JaccardJoin(
        create_df(spark, "doc_id bigint, text string", rows)
    ).link_counts()
    assert to_sorted_tuples(counts_df) == [
        (None, 0),
        (1, 1),
        (1, 1),
        (2, 1),
        (2, 1),
        (3, 0),
        (4, 0),
    ]
    assert JaccardJoin(documents(spark, [])).link_counts().collect() == []


def test_threshold_is_inclusive_and_task_retries_do_not_affect_results(spark):
    words = [f"w{i}" for i in range(20)]
    texts = [" ".join(subset) for subset in (words, words[:17], words[4:])]
    docs_df = fail_first_task_attempt(documents(spark, texts))
    assert to_sorted_tuples(JaccardJoin(docs_df, 1, 0.85).pairs()) == [(0, 1, 0.85)]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 50)
    rows = [
        (7, text),
        (3, text + " more"),
        (9, other_text),
        (9, other_text),
        (None, "x"),
        (4, None),
        (5, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            create_df(spark, "doc_id bigint, text string", rows), "size"
        )
    )
    assert to_sorted_tuples(deduplicated_df, "doc_id") == [(3,), (4,), (5,), (9,)]
    assert_conflicting_columns_preserved(deduplicated_df)


def test_connected_components_converge_over_multiple_passes(spark):
    path_edges = list(pairwise(range(100, 160)))
    star_edges = [(50, leaf) for leaf in range(30)]
    edges = [*path_edges, *star_edges, (-5, -5), (200, 201), (201, 200)]
    components_df = connected_components(
        create_df(spark, "a bigint, b bigint", edges), edges_per_task=25
    )
    assert dict(to_sorted_tuples(components_df)) == least_reachable(
        {endpoint for edge in edges for endpoint in edge}, edges
    )


def test_near_duplicate_groups_on_generated_documents(spark, data_dir):
    texts = [row["text"] for row in read_generated_rows(data_dir, "documents")]
    groups_df = near_duplicate_groups(spark, str(data_dir / "sf0.001"))
    assert to_sorted_tuples(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == expected_groups(texts, 4, 85)
