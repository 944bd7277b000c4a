"""Tests for URL rule matching, word segmentation and classification. All URLs are synthetic."""

from itertools import permutations

from ledgermill.llm.queries import URL_RULES, url_verdicts
from ledgermill.llm.url_filter import count_words, classify_urls, segment_names
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    collect_sorted,
    with_conflicting_columns,
)
from tests.support import create_df, to_sorted_tuples

PAGES = "page_id bigint, url string"
COUNTS = "word string, n bigint"


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "http://A.Example.ORG/en/12?x=/es/": (
            "a.example.org",
            "/en/12",
            "example.org/en/1",
        ),
        "http://example.org/en/2#/en/1": ("example.org", "/en/2", "org/"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
        "http://example.org": ("example.org", "", None),
        "http://example.org:80/es/": ("example.org:80", "/es/", None),
        "x://É.com/de/\n://b.org/": ("É.com", "/de/\n://b.org/", "com/de/"),
        "http://b.com?to=/fr/": ("b.com", "", None),
        "http://b.net/" + "z" * 3000: ("b.net", "/" + "z" * 3000, None),
        "http://b.net" + "/a" * 100_000: ("b.net", "/a" * 100_000, None),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES, enumerate([*cases, *cases])), "host", "rule", "name"
    )
    classified_df = classify_urls(pages_df, create_df(spark, COUNTS, []), URL_RULES)
    rows = collect_sorted(classified_df, "page_id")
    assert [(row["host"], row["path"], row["rule"]) for row in rows] == 2 * [
        *cases.values()
    ]
    verdicts_by_rule = {str(rule): [rule.verdict] for rule in URL_RULES} | {
        None: ["allow", "block"]
    }
    assert all(row["verdict"] in verdicts_by_rule[row["rule"]] for row in rows)
    assert_conflicting_columns_preserved(classified_df)


def test_segments_names_into_most_probable_words(spark):
    texts = [
        "Now here " * 50 + "no where, expert, experts exchange " * 5 + "s change",
        None,
    ]
    names_df = create_df(
        spark, "name string", [("nowhere",), ("expertsexchange",), ("qzxcasinonow",)]
    )
    assert dict(
        to_sorted_tuples(
            segment_names(names_df, count_words(documents(spark, texts)), ["casino"])
        )
    ) == {
        "nowhere": ["now", "here"],
        "expertsexchange": ["experts", "exchange"],
        "qzxcasinonow": ["qzx", "casino", "now"],
    }


def test_classifies_held_out_hosts_by_word_features(spark):
    vocabulary = {
        True: ["lucky", "spin", "bonus", "cash"],
        False: ["town", "library", "news", "park"],
    }
    labelled_urls = [
        (f"https://{a}{b}.example.net/{c}-page", blocked)
        for blocked, words in vocabulary.items()
        for a, b, c in permutations(words, 3)
    ][::2]
    word_counts_df = create_df(
        spark, COUNTS, [(word, 10) for words in vocabulary.values() for word in words]
    )
    train_df = create_df(
        spark, "url string, blocked boolean", [*labelled_urls[::2], (None, None)]
    )
    held_out_df = create_df(spark, "url string, expected boolean", labelled_urls[1::2])
    classified_df = classify_urls(held_out_df, word_counts_df, examples=train_df)
    assert set(to_sorted_tuples(classified_df, "expected", "verdict")) == {
        (True, "block"),
        (False, "allow"),
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(
            create_df(spark, PAGES, []), create_df(spark, COUNTS, []), URL_RULES
        ).collect()
        == []
    )


def test_url_verdicts_query_meets_accuracy_threshold(spark, data_dir):
    rows = collect_sorted(url_verdicts(spark, str(data_dir / "sf0.1")), "page_id")
    unmatched_rows = [row for row in rows if row["rule"] is None]
    # In the generated pages, only hosts that should be blocked contain a hyphen.
    correct_mask = [
        ("-" in row["host"]) == (row["verdict"] == "block") for row in unmatched_rows
    ]
    assert sum(correct_mask) >= 0.97 * len(correct_mask)
    assert all(
        row["verdict"] == "block" for row in unmatched_rows if "casino" in row["host"]
    )
