"""Tests that multi-stage operators return the same rows when failed tasks are retried."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from ledgermill.llm.language import fit_language_model, identify_languages
from ledgermill.llm.piece_model import load_piece_model
from ledgermill.llm.pieces import encode_pieces
from ledgermill.llm.queries import PIECE_MODEL
from ledgermill.llm.repeats import remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    fail_first_task_attempt,
    collect_sorted,
    generate_text,
)


def repeats(docs: DataFrame) -> DataFrame:
    return remove_duplicate_substrings(docs, min_bytes=40)


def pieces(docs: DataFrame) -> DataFrame:
    return encode_pieces(docs, load_piece_model(PIECE_MODEL), chunk_size=500)


def languages(docs: DataFrame) -> DataFrame:
    label = when(col("text").startswith("w"), "one").otherwise("other")
    return identify_languages(docs, fit_language_model(docs.withColumn("lang", label)))


@pytest.mark.parametrize("operator", [repeats, pieces, languages])
def test_task_retries_do_not_change_output(spark, operator):
    overlapping_texts = [
        f"{generate_text(n, 100)} {generate_text(0, 30)} {generate_text(n + 10, 100)}"
        for n in range(1, 6)
    ]
    docs = documents(spark, [*EDGE_CASE_TEXTS, *overlapping_texts])
    assert collect_sorted(operator(fail_first_task_attempt(docs))) == collect_sorted(
        operator(docs)
    )
