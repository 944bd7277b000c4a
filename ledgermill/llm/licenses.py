"""License scanning with ordered signature rules.

An Aho-Corasick automaton finds all rule keywords in a single pass over the text, and only rules
whose keyword is present are evaluated. Overlapping detections are resolved by priority and span.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    arrow_udf,
    coalesce,
    col,
    lit,
    sort_array,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ledgermill.llm.frames import to_utf8_bytes, with_struct_fields
from ledgermill.llm.license_rules import SIGNATURES, Signature
from ledgermill.llm.words import ALPHANUMERIC_TABLE

_RESULT_SCHEMA = """
    n_words bigint,
    detections array<struct<
        label: string, first_word: bigint, last_word: bigint, score: double, firm: boolean>>
"""


def scan_licenses(
    docs_df: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Add license detection columns for each row's full ``text``, in one pass without a shuffle.

    - ``n_words``: word count. A word is a run of ASCII alphanumerics and non-ASCII characters.
    - ``detections``: ``label``, ``first_word``, ``last_word``, ``score`` and ``firm``, by position.
    - ``licenses``: the sorted distinct labels. ``license_score``: the highest score, or 0.

    A detection is suppressed if it overlaps a retained one of higher priority, or is contained in
    a retained one of equal priority. For the same span and priority, the earlier rule takes
    precedence. ``firm`` detections are always retained. Rows are scanned independently; null and
    empty texts have no words and no detections.
    """
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    arrow_type = to_arrow_type(result_schema)

    @arrow_udf(result_schema)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner(signatures)
        for texts in batches:
            yield pa.array([scanner.scan(text.as_py()) for text in texts], arrow_type)

    detections = col("detections")
    return with_struct_fields(
        docs_df, scan.asNondeterministic()(to_utf8_bytes("text"))
    ).withColumns(
        {
            "licenses": sort_array(array_distinct(detections["label"])),
            "license_score": coalesce(array_max(detections["score"]), lit(0.0)),
        }
    )


class Detection(NamedTuple):
    """A single signature match. Word indices are zero-based and inclusive."""

    label: str
    first_word: int
    last_word: int
    score: float
    firm: bool


class LicenseScanner:
    """Matches text against compiled license signatures, using a keyword prefilter."""

    def __init__(self, signatures: Sequence[Signature]) -> None:
        self._signatures = signatures
        # Consume the leading space, but use a lookahead for the trailing one.
        self._patterns = [
            re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in signatures
        ]
        rule_ids_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(signatures):
            rule_ids_by_keyword[rule.keyword.encode().decode("latin-1")].append(rule_id)
        self._keywords = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self._keywords.add_word(keyword, rule_ids)
        self._keywords.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[Detection]]:
        """Return the word count and license detections for a text."""
        normalized = _normalize_spacing(text)
        n_words = normalized.count(b" ") - 1
        keyword_hits = (
            self._keywords.iter(normalized.decode("latin-1"))
            if self._signatures
            else ()
        )
        candidate_ids = sorted(
            {rule_id for _, rule_ids in keyword_hits for rule_id in rule_ids}
        )
        matches = [
            (i, *match.span())
            for i in candidate_ids
            for match in self._patterns[i].finditer(normalized)
        ]
        if not matches:
            return n_words, []
        space_offsets = np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" "))
        word_spans = np.searchsorted(
            space_offsets, [span for _, *span in matches]
        ).tolist()
        detections = []
        for (rule_id, *_), (start, stop) in zip(matches, word_spans, strict=True):
            rule = self._signatures[rule_id]
            detections.append(
                Detection(rule.label, start, stop - 1, rule.priority / 100, rule.firm)
            )
        return n_words, _suppress_detections(detections)


def _normalize_spacing(text: bytes) -> bytes:
    """Return the normalized words with a single space around each.

    Avoids splitting into a list of words, which would use far more memory.
    """
    normalized = b" %b " % text.translate(ALPHANUMERIC_TABLE)
    while b"  " in normalized:
        normalized = normalized.replace(b"  ", b" ")
    return normalized


def _suppress_detections(detections: list[Detection]) -> list[Detection]:
    """Resolve overlapping detections greedily, by descending score and then span length."""
    retained, retained_by_word = [], defaultdict(list)
    for candidate in sorted(
        detections, key=lambda d: (-d.score, d.first_word - d.last_word)
    ):
        word_indices = range(candidate.first_word, candidate.last_word + 1)
        is_dominated = any(
            other.score > candidate.score
            or other.first_word
            <= candidate.first_word
            <= candidate.last_word
            <= other.last_word
            for word_index in word_indices
            for other in retained_by_word[word_index]
        )
        if candidate.firm or not is_dominated:
            retained.append(candidate)
            for word_index in word_indices:
                retained_by_word[word_index].append(candidate)
    return sorted(retained, key=lambda d: (d.first_word, d.last_word, d.label))
