"""Tests for license signatures, their precedence and the keyword prefilter."""

import re

import pytest

from ledgermill.llm.license_rules import UNSUPPRESSIBLE_PHRASES, SIGNATURES, Signature
from ledgermill.llm.licenses import LicenseScanner, scan_licenses
from ledgermill.llm.queries import license_labels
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

SCANNER = LicenseScanner(SIGNATURES)


def labels(text: str, scanner: LicenseScanner = SCANNER) -> list[str]:
    return [detection.label for detection in scanner.scan(text.encode())[1]]


def expand_pattern_alternatives(pattern: str) -> set[str]:
    """Return one sample string for each alternative in a signature's regex pattern."""
    substitutions = {
        r"\(\?![^()]*\)": "",
        r"\(\?:\\S\+ \)\{\d,\d+\}\?": "x ",
        r"\[0-9\]\{2\}": "99",
    }
    for regex, replacement in (
        substitutions | {r"\[(.)[^\]]*\]": r"\1", r"([^()])\?": r"(?:\1)?"}
    ).items():
        pattern = re.sub(regex, replacement, pattern)
    if not (group := re.search(r"\(\?:([^()]*)\)(\?)?", pattern)):
        return set(pattern.split("|"))
    alternatives = group[1].split("|") + [""] * bool(group[2])
    prefix_and_suffix = pattern[: group.start()], pattern[group.end() :]
    return set().union(
        *(
            expand_pattern_alternatives(alternative.join(prefix_and_suffix))
            for alternative in alternatives
        )
    )


def test_every_pattern_alternative_contains_rule_keyword():
    assert len(SIGNATURES) > 250
    for rule in SIGNATURES:
        for text in expand_pattern_alternatives(rule.pattern):
            assert re.fullmatch(rule.pattern, text) and rule.keyword in text, (
                rule,
                text,
            )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("the GNU General Public License, version 3.", ["gpl-3"]),
        ("GNU Lesser General Public License v2.1 or later", ["lgpl-2.1-or-later"]),
        ("GNU Affero General Public License, version 3", ["agpl-3"]),
        ("GNU Lesser General Public License", ["lgpl"]),
        ("SPDX-License-Identifier: GPL-2.0-or-later", ["gpl-2-or-later"]),
        ("GPLv2, or the 3-Clause BSD license", ["gpl-2", "bsd-3-clause"]),
        ("Creative Commons Attribution-ShareAlike 4.0", ["cc-by-sa"]),
        ("https://creativecommons.org/licenses/by-nc-nd/4.0/", ["cc-by-nc-nd"]),
        ("CC BY-NC-SA 4.0", ["cc-by-nc", "cc-by-nc-sa"]),
        (
            "Copyright © 2020. Tous droits réservés.",
            ["copyright", "all-rights-reserved"],
        ),
        ("Released under the MIT License. Under the MIT license!", ["mit", "mit"]),
        ("thunder the mit licenses, apache helicopters, a gplx, acc by nc", []),
    ],
)
def test_most_specific_match_takes_precedence(text, expected):
    assert labels(text) == expected


def test_suppression_by_priority_containment_and_order():
    def make_rule(label: str, phrase: str, priority: int) -> Signature:
        return Signature(label, phrase, phrase, priority)

    rules = [
        make_rule("ab", "a b", 50),
        make_rule("twin", "a b", 50),
        make_rule("bc", "b c", 50),
    ]
    scanner = LicenseScanner(
        [*rules, make_rule("b", "b", 50), make_rule("cd", "c d", 60)]
    )
    assert labels("a b c", scanner) == ["ab", "bc"]
    assert labels("b c d", scanner) == ["b", "cd"]
    assert labels("a b", LicenseScanner([])) == []


def test_scan_licenses_handles_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 100_000) + " CC0"]
    scanned_df = scan_licenses(
        with_conflicting_columns(documents(spark, texts), "detections", "licenses")
    )
    rows = collect_sorted(scanned_df)
    assert [row["n_words"] for row in rows] == [
        len(plain_words(text)) for text in texts
    ]
    assert [row["licenses"] for row in rows] == [[]] * len(EDGE_CASE_TEXTS) + [
        ["cc0-1"]
    ]
    assert rows[-1]["detections"][0]["first_word"] == 100_000
    assert_conflicting_columns_preserved(scanned_df)
    assert scan_licenses(documents(spark, [])).collect() == []


def test_license_labels_on_generated_documents(spark, data_dir):
    rows = collect_sorted(license_labels(spark, str(data_dir / "sf0.01")))
    for row, document in zip(
        rows, read_generated_rows(data_dir, "documents", "sf0.01"), strict=True
    ):
        normalized_text = b" ".join([b"", *plain_words(document["text"]), b""]).decode()
        expected_matches = [
            (normalized_text.count(" ", 0, match.start()), label)
            for phrase, label in UNSUPPRESSIBLE_PHRASES.items()
            for match in re.finditer(f"(?= {phrase} )", normalized_text)
        ]
        positions = [position for position, _ in expected_matches]
        base_labels = {label for _, label in expected_matches}
        bounds = min(positions, default=None), max(positions, default=None)
        assert (row["n_base"], row["first_word"], row["last_word"]) == (
            len(expected_matches),
            *bounds,
        )
        assert row["base_labels"] == ",".join(sorted(base_labels))
        assert base_labels <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1
    assert {"mit", "apache-2", "gpl-3", "all-rights-reserved"} <= {
        row["labels"] for row in rows
    }
