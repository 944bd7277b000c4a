"""Tests that pseudonyms are format-preserving, consistent and reversible. All PII is synthetic."""

import ipaddress
import re
from datetime import date, datetime, timedelta

from ledgermill.llm.pseudonyms import pseudonymize
from ledgermill.llm.queries import get_pseudonym_key, pseudonymized_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    collect_sorted,
    generate_text,
    read_generated_rows,
    with_conflicting_columns,
)

PSEUDONYM_KEY = "a key made up for the test"


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def passes_luhn(card: str) -> bool:
    terms = (
        int(digit) * (1 + i % 2)
        for i, digit in enumerate(reversed(extract_digits(card)))
    )
    return sum(sum(divmod(term, 10)) for term in terms) % 10 == 0


def is_iban(text: str) -> bool:
    compact = text.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def make_pattern_matcher(pattern: str):
    return re.compile(pattern).fullmatch


VALID_PII_CHECKS = {
    "4111111111111111": lambda value: passes_luhn(value)
    and re.fullmatch(r"4\d{15}", value),
    "4111-1111-1111-1111": make_pattern_matcher(r"(\d{4}-){3}\d{4}"),
    "3782 822463 10005": passes_luhn,
    "GB82 WEST 1234 5698 7654 32": lambda value: is_iban(value) and "WEST" in value,
    "DE89370400440532013000": is_iban,
    "MT84 MALT 0110 0001 2345 MTLC AST0 01S": is_iban,
    "078-05-1120": make_pattern_matcher(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"),
    "192.0.2.1": ipaddress.IPv4Address,
    "+1 (202) 555-0143": make_pattern_matcher(r"\+1 \(\d{3}\) \d{3}-\d{4}"),
    "202-555-0143": make_pattern_matcher(r"\d{3}-\d{3}-\d{4}"),
    "+44 20 7946 0958": make_pattern_matcher(r"\+44 \d\d \d{4} \d{4}"),
    "+1 2025550143": make_pattern_matcher(r"\+1 \d{10}"),
    "+91 55501 43210": make_pattern_matcher(r"\+91 \d{5} \d{5}"),
    "1984-02-29": date.fromisoformat,
    "02/29/1984": lambda value: datetime.strptime(value, "%m/%d/%Y"),
    "29.02.1984": lambda value: datetime.strptime(value, "%d.%m.%Y"),
    "Zoë.Doe7@mail.example.org": make_pattern_matcher(
        r"[A-Z][a-z][à-þ]\.[A-Z]\w\w\d@\w{4}\.\w{7}\.org"
    ),
    "zoë.doe7@mail.example.org": str.islower,
}
INVALID_PII_VALUES = [
    "4111111111111112",
    "GB83 WEST 1234 5698 7654 32",
    "666-05-1120",
    "192.0.2.256",
    "1.2.3.4.5",
    "1983-02-29",
    "+3.14159265 or +1234567.89",
    "version 2.0, 1999, 3.14159265358979, x4111111111111111 and @home",
]


def rewritten(spark, texts, key=PSEUDONYM_KEY, restore=False) -> list[str]:
    return [
        row["text"]
        for row in collect_sorted(pseudonymize(documents(spark, texts), key, restore))
    ]


def test_pseudonyms_are_valid_and_consistent_across_formats(spark):
    pseudonyms = dict(
        zip(VALID_PII_CHECKS, rewritten(spark, VALID_PII_CHECKS), strict=True)
    )
    assert [
        value
        for value, is_valid in VALID_PII_CHECKS.items()
        if pseudonyms[value] == value or not is_valid(pseudonyms[value])
    ] == []
    assert (
        extract_digits(pseudonyms["4111-1111-1111-1111"])
        == pseudonyms["4111111111111111"]
    )
    assert extract_digits(pseudonyms["+1 (202) 555-0143"]) == "1" + extract_digits(
        pseudonyms["202-555-0143"]
    )
    assert (
        pseudonyms["Zoë.Doe7@mail.example.org"].lower()
        == pseudonyms["zoë.doe7@mail.example.org"]
    )
    pseudonym_date = date.fromisoformat(pseudonyms["1984-02-29"])
    assert (pseudonyms["02/29/1984"], pseudonyms["29.02.1984"]) == (
        f"{pseudonym_date:%m/%d/%Y}",
        f"{pseudonym_date:%d.%m.%Y}",
    )

    filler = generate_text(1, 50_000)
    combined = rewritten(spark, [f"{filler} ({'; '.join(VALID_PII_CHECKS)})."])
    assert combined == [f"{filler} ({'; '.join(pseudonyms.values())})."]
    assert not set(rewritten(spark, VALID_PII_CHECKS, "another key")) & set(
        pseudonyms.values()
    )


def test_mapping_is_one_to_one_and_reversible(spark):
    values = [
        str(date(1900, 1, 1) + timedelta(days))
        for days in [*range(0, 73049, 97), 73048]
    ]
    values += [f"{area:03}-01-0001" for area in range(1, 900) if area != 666]
    values += [f"10.0.0.{host}" for host in range(256)] + list(VALID_PII_CHECKS)
    pseudonyms = rewritten(spark, values)
    assert len(set(pseudonyms)) == len(set(values))
    assert rewritten(spark, pseudonyms, restore=True) == values


def test_detects_pii_adjacent_to_numbers_or_words(spark):
    templates = {
        "4111 1111 1111 1111": "valid until 2031 {} 737",
        "5555 5555 5555 4444": "order 1234 {}",
        "2223 0031 2200 3222": "{} 2031",
        "BE68 5390 0754 7034": "{} BANK",
        "ES91 2100 0418 4502 0005 1332": "pay to {} 250 euros",
        "+44 20 7946 0958": "{} 1000 times",
    }
    texts = [template.format(value) for value, template in templates.items()]
    standalone = rewritten(spark, templates)
    in_context = rewritten(spark, texts)
    assert not set(standalone) & set(templates)
    assert in_context == list(map(str.format, templates.values(), standalone))
    assert rewritten(spark, in_context, restore=True) == texts


def test_text_without_valid_pii_is_unchanged(spark):
    texts = [*INVALID_PII_VALUES, *EDGE_CASE_TEXTS, *INVALID_PII_VALUES]
    result = pseudonymize(
        with_conflicting_columns(documents(spark, texts), "n_pseudonyms"), PSEUDONYM_KEY
    )
    assert [(row["text"], row["n_pseudonyms"]) for row in collect_sorted(result)] == [
        (t, 0) for t in texts
    ]
    assert_conflicting_columns_preserved(result)
    assert pseudonymize(documents(spark, []), PSEUDONYM_KEY).collect() == []


def test_pseudonymized_texts_query_replaces_pii_without_python_udf_or_shuffle(
    spark, data_dir, capsys
):
    result = pseudonymized_texts(spark, str(data_dir / "sf0.01"))
    result.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    texts = [
        row["text"] for row in read_generated_rows(data_dir, "documents", "sf0.01")
    ]
    pii_pattern = re.compile(
        r"\S+@\S+\w|\b\d{16}\b|\d+(?:\.\d+){3}|\(\d{3}\) \d{3}-\d{4}"
    )
    for row, text in zip(collect_sorted(result), texts, strict=True):
        input_matches, output_matches = pii_pattern.findall(text), pii_pattern.findall(
            row["text"]
        )
        valid_mask = [
            not value.isdigit() or passes_luhn(value) for value in input_matches
        ]
        assert [
            before != after
            for before, after in zip(input_matches, output_matches, strict=True)
        ] == valid_mask
        assert row["n_pseudonyms"] == sum(valid_mask)
    restored_df = pseudonymize(result, get_pseudonym_key(spark), restore=True)
    assert [row["text"] for row in collect_sorted(restored_df)] == texts
