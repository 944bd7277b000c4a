"""Tests that token counts match the reference tokenizers run on unsplit texts."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import WordLevel

from ledgermill.llm import token_counts
from ledgermill.llm.fragments import read_tokenizer
from ledgermill.llm.queries import document_token_counts
from ledgermill.llm.token_counts import count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    collect_sorted,
    generate_text,
    read_generated_rows,
    with_conflicting_columns,
)

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]


def get_reference_token_counts(
    tokenizer_name: str, texts: list[str | None]
) -> list[int]:
    path = str(Path(os.environ["TOKENIZER_DIR"], tokenizer_name))
    texts = [text or "" for text in texts]
    if tokenizer_name.endswith(".model"):
        return [*map(len, SentencePieceProcessor(model_file=path).encode(texts))]
    tokenizer = Tokenizer.from_file(path)
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_splitting_texts_preserves_token_counts(spark, name):
    rng = random.Random(1)
    parts = [*"    ab1.'\n\té▁\u00a0\u2003\u0085\u0301東", "'s", "<|endoftext|>"]
    random_texts = ["".join(rng.choices(parts, k=200)) for _ in range(40)]
    unspaced_text = generate_text(2, 15_000).replace(" ", ",")
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_text(1, 10_000),
        unspaced_text,
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_sorted(count_tokens(documents(spark, texts), name, batch_bytes=1000))
    assert [row["n_tokens"] for row in rows] == get_reference_token_counts(name, texts)
    assert [row["n_bytes"] for row in rows] == [
        len((text or "").encode()) for text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZERS)
@pytest.mark.parametrize(
    "parts",
    [
        [*"東京は晴れです明日雨、。"],
        ['{"id":', "12", ",", '"name"', "}", "3.5", "http://", "a/b", ";"],
        [*"abΣİ1²_.,!'\n\r\té▁\u00a0\u0301", "'s", "'ll", "<|endoftext|>", "</s>"],
    ],
    ids=["japanese", "minified", "noise"],
)
def test_text_without_spaces_is_counted_exactly_in_bounded_chunks(name, parts):
    make_length_fn = (
        token_counts._make_json_length_fn
        if name.endswith(".json")
        else token_counts._make_sentencepiece_length_fn
    )
    length_fn = make_length_fn(read_tokenizer(name))
    chunk_sizes = []

    def length_fn_spy(texts: list[str]) -> list[int]:
        chunk_sizes.extend(map(len, texts))
        return length_fn(texts)

    unspaced_text = "".join(random.Random(2).choices(parts, k=70_000))
    texts = [unspaced_text, f"one two{unspaced_text} three"]
    counts = token_counts._TokenCounter(length_fn_spy).count(
        pa.array(texts, pa.binary()), 1 << 20
    )
    assert counts.to_pylist() == get_reference_token_counts(name, texts)
    assert max(chunk_sizes) < 10_000


def test_does_not_split_text_when_tokens_span_words(spark, tmp_path):
    Tokenizer(WordLevel({"?": 0, "new york": 1}, "?")).save(
        str(tmp_path / "phrases.json")
    )
    result = count_tokens(documents(spark, ["new york"]), "phrases.json", str(tmp_path))
    assert result.first().n_tokens == 1


def test_handles_empty_input_and_conflicting_columns(spark):
    assert count_tokens(documents(spark, []), "word_bpe_49k.json").collect() == []
    docs = with_conflicting_columns(documents(spark, ["a b"]), "n_tokens")
    assert_conflicting_columns_preserved(count_tokens(docs, "word_bpe_49k.json"))


def test_document_token_counts_query_matches_reference(spark, data_dir):
    texts = [row["text"] for row in read_generated_rows(data_dir, "documents")]
    rows = collect_sorted(document_token_counts(spark, str(data_dir / "sf0.001")))
    expected = get_reference_token_counts("word_bpe_49k.json", texts)
    assert [row["n_tokens"] for row in rows] == expected
    assert [row["over_limit"] for row in rows] == [n > 2048 for n in expected]
