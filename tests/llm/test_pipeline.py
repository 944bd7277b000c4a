"""Tests that each pipeline stage runs on the previous stage's output. All PII is synthetic."""

from pathlib import Path

from pyspark.sql import SparkSession

import corpus_pipeline
from ledgermill.llm.piece_model import load_piece_model
from ledgermill.llm.pieces import decode_pieces
from ledgermill.llm.queries import PIECE_MODEL
from ledgermill.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, to_sorted_tuples

LEAKED_TEXT = generate_text(99, 12)


def write_source(spark: SparkSession, source_dir: Path, texts: list[str | None]) -> str:
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    create_df(spark, DOCUMENTS.schema, rows).write.parquet(
        DOCUMENTS.path(str(source_dir))
    )
    benchmark_df = create_df(
        spark, "item_id string, text string", [("first", LEAKED_TEXT)]
    )
    benchmark_df.write.parquet(f"{source_dir}/benchmark.parquet")
    return str(source_dir)


def test_pipeline_applies_all_stages(spark, tmp_path):
    long_text = generate_text(1, 6000)
    pii_text = f"{generate_text(2, 40)} 4111111111111111"
    texts = [
        long_text,
        "?!",
        f"{long_text} more",
        long_text,
        f"{generate_text(3, 40)} {LEAKED_TEXT}",
        pii_text,
        None,
    ]
    result = corpus_pipeline.run(spark, write_source(spark, tmp_path, texts))
    first, second = collect_sorted(decode_pieces(result, load_piece_model(PIECE_MODEL)))
    assert (first["doc_id"], first["decoded"], first["round_trip"]) == (
        0,
        long_text,
        True,
    )
    assert second["doc_id"] == 5 and second["decoded"] != pii_text
    assert second["decoded"][:-15] == pii_text[:-15]


def test_stages_handle_edge_case_rows_and_extra_columns(spark, tmp_path):
    source_dir = write_source(spark, tmp_path, [])
    texts = [*EDGE_CASE_TEXTS[:4], generate_text(1, 50)]
    rows = [(doc_id, text, "en", None, None) for doc_id, text in enumerate(texts)]
    rows += [rows[-1], (None, generate_text(2, 50), None, None, None)]
    docs = create_df(spark, DOCUMENTS.schema, rows)
    all_ids = [None, 0, 1, 2, 3, 4, 4]
    expected = [[None, 4, 4], [0, 1, 2, 3, 4], all_ids, all_ids, all_ids]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.PIPELINE_STAGES, expected, strict=True
    ):
        result = stage(
            spark,
            with_conflicting_columns(docs, "language", "component_id", "ids"),
            source_dir,
        )
        assert [
            doc_id for (doc_id,) in to_sorted_tuples(result, "doc_id")
        ] == expected_ids, name
        assert name == "sentencepiece" or result.dtypes == docs.dtypes


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_source(spark, tmp_path, [])).collect() == []
