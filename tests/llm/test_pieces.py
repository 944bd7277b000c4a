"""Tests that chunked encoding matches SentencePiece token IDs and round-trips through decoding."""

import random
import re

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from ledgermill.llm.piece_lattice import Lattice, find_best_states, max_plus
from ledgermill.llm.piece_model import PieceModel, load_piece_model
from ledgermill.llm.pieces import decode_pieces, encode_pieces
from ledgermill.llm.queries import PIECE_MODEL, document_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    collect_sorted,
    generate_text,
    read_generated_rows,
    with_conflicting_columns,
)
from tests.support import create_df


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return load_piece_model(PIECE_MODEL)


def library(model: PieceModel) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model.file)


def encode_in_chunks(
    model: PieceModel, texts: list[str], chunk_size: int
) -> list[list[int]]:
    lattice = Lattice(model)
    processor = library(model)
    encoded = []
    for text in texts:
        chunks = lattice.chunks(processor.normalize(text), chunk_size)
        states = find_best_states([lattice.transfer(chunk) for chunk in chunks])
        backtraces = map(lattice.backtrace, chunks, states, states[1:])
        encoded.append(
            [
                token_id
                for head, mid, tail in backtraces
                for token_id in head + processor.encode(mid) + tail
            ]
        )
    return encoded


@pytest.mark.parametrize("size", [1, 3, 16, 50])
def test_chunked_bpe_matches_sentencepiece_for_any_chunk_size(model, size):
    rng = random.Random(size)
    parts = [*"  aeinst=\n東😀é", "the", "tion", "international", " " * 7]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(15)]
    texts += [
        "a" * 99,
        " " * 40 + "x",
        "=" * 70,
        "unbelievablyinternationalization" * 3,
    ]
    assert encode_in_chunks(model, texts, size) == library(model).encode(texts)


@pytest.mark.parametrize("spanning", [[], ["a▁b"]])
def test_chunked_unigram_matches_sentencepiece(tmp_path, spanning):
    rng, proto = random.Random(2), ModelProto()
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    proto.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for piece in [*"▁abc", "▁a", "ab", "bc", "ca", "abc", "▁cab", *spanning]:
        proto.pieces.add(piece=piece, score=-rng.uniform(1, 5))
    (tmp_path / "small.model").write_bytes(proto.SerializeToString())
    unigram = load_piece_model("small.model", str(tmp_path))
    texts = ["".join(rng.choices("aabbcc ?", k=60)) for _ in range(20)]
    assert encode_in_chunks(unigram, texts, 4) == library(unigram).encode(texts)


def test_max_plus_is_associative():
    a, b, c = (np.random.default_rng(n).integers(-9, 0, (n, n + 1)) for n in (2, 3, 4))
    assert (max_plus(max_plus(a, b), c) == max_plus(a, max_plus(b, c))).all()


def test_encodes_and_decodes_short_and_long_texts(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 5000),
        generate_text(1, 5000),
        generate_text(2, 30),
    ]
    docs = with_conflicting_columns(documents(spark, texts), "ids", "number", "decoded")
    result = decode_pieces(encode_pieces(docs, model, chunk_size=97), model)
    rows = collect_sorted(result)
    expected = library(model).encode([text or "" for text in texts])
    assert [row["ids"] for row in rows] == expected
    assert [row["decoded"] for row in rows] == [
        (text or "").replace("▁", " ") for text in texts
    ]
    assert [row["round_trip"] for row in rows] == [
        "▁" not in (text or "") for text in texts
    ]
    assert_conflicting_columns_preserved(result)


def test_plan_reuses_chunk_shuffle_exchange(spark, model, capsys):
    encoded_df = encode_pieces(
        documents(spark, [generate_text(1, 100)]), model, chunk_size=97
    )
    encoded_df.collect()
    encoded_df.explain()
    assert re.search(r"ReusedExchange \[[^\]]*stop", capsys.readouterr().out)


def test_decoding_edge_case_ids_matches_sentencepiece(spark, model):
    id_lists = [[], [1, 415, 2], [0, 415], [259, 264], [35, 415], [1, 2], [200, 415]]
    ids_df = create_df(
        spark, "doc_id int, ids array<int>", enumerate([*id_lists, None, [None, 10**6]])
    )
    expected = [*map(library(model).decode, [*id_lists, [], [0, 0]])]
    assert [
        row["decoded"] for row in collect_sorted(decode_pieces(ids_df, model))
    ] == expected


def test_empty_input_returns_no_rows(spark, model):
    assert (
        decode_pieces(encode_pieces(documents(spark, []), model), model).collect() == []
    )


def test_document_pieces_query_matches_sentencepiece(spark, data_dir, model):
    texts = [row["text"] for row in read_generated_rows(data_dir, "documents")]
    rows = collect_sorted(document_pieces(spark, str(data_dir / "sf0.001")))
    assert [row["ids"] for row in rows] == library(model).encode(texts)
    assert all(row["round_trip"] and row["n_tokens"] == len(row["ids"]) for row in rows)
