"""Tests for benchmark decontamination against a brute-force reference implementation."""

import hashlib
from collections import defaultdict

import pytest

from ledgermill.llm.decontamination import drop_contaminated, find_benchmark_matches
from ledgermill.llm.queries import benchmark_overlap
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    collect_sorted,
    plain_words,
    generate_text,
    read_generated_rows,
    with_conflicting_columns,
)
from tests.support import create_df, to_sorted_tuples

ITEM_SCHEMA = "item_id bigint, text string"


def brute_force_hits(
    texts: list, items: list[tuple], window: int
) -> list[tuple[int, int, list[str]]]:
    """Return each text's word count, matched word count and matching benchmark item IDs."""
    ngram_index, results = defaultdict(set), []
    for item_id, text in items:
        words = plain_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index[tuple(words[start : start + window])].add(str(item_id))
    for words in map(plain_words, texts):
        hit_positions, matched_ids = set(), set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions = hit_positions.union(range(start, start + length))
                    matched_ids = matched_ids | item_ids
        results.append((len(words), len(hit_positions), sorted(matched_ids)))
    return results


def collect_hits(matches_df) -> list[tuple[int, int, list[str]]]:
    """Collect ``find_benchmark_matches`` output in the format ``brute_force_hits`` returns."""
    return [
        (
            row["n_words"],
            row["n_hit"],
            sorted({match["item_id"] for match in row["matches"]}),
        )
        for row in collect_sorted(matches_df)
    ]


@pytest.mark.parametrize("settings", [{}, {"shard_bytes": 500, "block_bytes": 300}])
def test_hits_match_brute_force(spark, settings):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *(generate_text(n, 80, vocabulary=6) for n in range(40)),
    ]
    items = [
        (n, generate_text(100 + n, n + 3, vocabulary=6).upper()) for n in range(12)
    ]
    items += [
        items[5],
        (20, None),
        (21, "?!"),
        (22, "They'll see, it's"),
        (23, texts[11][-60:]),
    ]
    matches_df = find_benchmark_matches(
        documents(spark, texts), create_df(spark, ITEM_SCHEMA, items), 4, **settings
    )
    assert collect_hits(matches_df) == brute_force_hits(texts, items, 4)


@pytest.mark.parametrize("shard_bytes", [1, 1 << 20])
def test_handles_short_items_and_words_missing_from_shard(spark, shard_bytes):
    texts = [
        "",
        "w0",
        "w0 " * 70,
        *(generate_text(n, n, vocabulary=2) for n in range(40)),
    ]
    items = [(n, generate_text(n, n % 12 + 1, vocabulary=3)) for n in range(60)]
    items += [(60, "absent"), (61, "w0 absent w0"), (62, "w0 " * 9 + "absent")]
    matches_df = find_benchmark_matches(
        documents(spark, texts),
        create_df(spark, ITEM_SCHEMA, items),
        shard_bytes=shard_bytes,
    )
    assert collect_hits(matches_df) == brute_force_hits(texts, items, 10)


def test_matches_are_maximal(spark):
    docs_df = documents(spark, ["x B c, d e y c d e", "a b", "c d"])
    items_df = create_df(spark, ITEM_SCHEMA, [(1, "a b c d e f"), (None, "y")])
    rows = collect_sorted(
        find_benchmark_matches(docs_df.coalesce(1), items_df, window=3)
    )
    assert [[tuple(match.values()) for match in row["matches"]] for row in rows] == [
        [(1, 4, "1", 1), (5, 1, None, 0), (6, 3, "1", 2)],
        [],
        [],
    ]
    assert [row["longest_match"] for row in rows] == [4, 0, 0]


def test_repeated_word_yields_one_match_per_alignment(spark):
    items_df = create_df(spark, ITEM_SCHEMA, [(1, "ha " * 200)])
    (row,) = collect_sorted(
        find_benchmark_matches(documents(spark, ["ha " * 20_000]), items_df)
    )
    assert (row["n_hit"], row["longest_match"], len(row["matches"])) == (
        20_000,
        200,
        20_181,
    )


def test_only_contaminated_rows_are_dropped(spark):
    rows = [(1, "one two three"), (2, "clean"), (2, "clean"), (None, None)]
    docs_df = with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows), "matches"
    )
    clean_df = drop_contaminated(
        docs_df, create_df(spark, ITEM_SCHEMA, [(1, "Two three")])
    )
    assert to_sorted_tuples(clean_df, "doc_id", "matches") == [
        (None, "mine"),
        (2, "mine"),
        (2, "mine"),
    ]
    assert_conflicting_columns_preserved(clean_df)


def test_handles_empty_tables(spark):
    empty_items_df = create_df(spark, ITEM_SCHEMA, [])
    assert (
        drop_contaminated(documents(spark, ["a b", None]), empty_items_df).count() == 2
    )
    assert (
        drop_contaminated(
            documents(spark, []), create_df(spark, ITEM_SCHEMA, [(1, "a")])
        ).count()
        == 0
    )


def test_benchmark_overlap_on_generated_documents(spark, data_dir):
    texts = [
        row["text"] for row in read_generated_rows(data_dir, "documents", "sf0.01")
    ]
    items = [
        tuple(row.values())
        for row in read_generated_rows(data_dir, "benchmark", "sf0.01")
    ]
    rows = collect_sorted(benchmark_overlap(spark, str(data_dir / "sf0.01")))
    assert any(row["contaminated"] for row in rows)
    assert [tuple(row.values())[1:6] for row in rows] == [
        (
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for n_words, n_hit, ids in brute_force_hits(texts, items, 10)
    ]
