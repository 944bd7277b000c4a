"""Token counts: batches are encoded inside Arrow functions, and only their lengths come back."""

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length, struct
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgermill.llm.arrays import slice_by_text_bytes
from ledgermill.llm.fragments import (
    PROBE_WORDS,
    FragmentCache,
    read_tokenizer,
    iter_fragment_batches,
)
from ledgermill.llm.frames import to_utf8_bytes, with_struct_fields

# The libraries need some hundred bytes for each token that they return.
_BYTES_PER_CALL = 1 << 16
# Text without spaces is cut at joints: a letter or digit, and the blank or punctuation after it.
_SPLIT_POINT_PATTERN = re.compile(r"[^\W_][\s,;:.!?/\"，、；：。！？]")
_PART_CHARACTERS = 1 << 13
_CONTEXT_CHARACTERS = 64


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    folder: str | None = None,
    batch_bytes: int = 4 << 20,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` of each ``text``, in one pass without a shuffle.

    ``tokenizer`` names a ``.json`` file of the tokenizers library or a SentencePiece ``.model``.
    Counts are the library's, without added special tokens, truncation or padding. Texts are taken
    ``batch_bytes`` at a time and cut between words, so a giant text needs no more working memory
    than many small ones, and a task encodes a frequent word once. Long runs without a space, as in
    Chinese or minified data, are cut at punctuation and line ends. A tokenizer whose tokens span
    words gets whole texts.

    Every row is counted on its own, repeated ones too. Null and empty texts have 0 bytes and 0
    tokens. Bytes that are not UTF-8 are counted as replacement characters.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer, folder))
    load = (
        _make_json_length_fn
        if tokenizer.endswith(".json")
        else _make_sentencepiece_length_fn
    )

    @arrow_udf("bigint")
    def lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _TokenCounter(load(model.value))
        for texts in batches:
            yield counter.count(texts, batch_bytes)

    n_bytes = octet_length(to_utf8_bytes("text")).cast("bigint")
    n_tokens = lengths.asNondeterministic()(to_utf8_bytes("text"))
    return with_struct_fields(
        docs, struct(n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))
    )


def _make_json_length_fn(model: bytes) -> Callable[[list[str]], list[int]]:
    # A task has one core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        *map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
    ]


def _make_sentencepiece_length_fn(model: bytes) -> Callable[[list[str]], list[int]]:
    processor = SentencePieceProcessor(model_proto=model)
    return lambda texts: [*map(len, processor.encode(texts, num_threads=1))]


class _TokenCounter:
    """Sums the lengths of fragments.

    Some tokenizers want the space in front of a word, and some put it there themselves. A probe
    tells which kind this one is, or that it is neither and texts must stay whole.
    """

    def __init__(self, lengths: Callable[[list[str]], list[int]]) -> None:
        self._lengths = lengths
        alone = np.array(lengths(list(PROBE_WORDS)))
        spaced = np.array(lengths([f" {word}" for word in PROBE_WORDS]))
        pairs = np.array(
            [lengths([f"{a} {b}" for b in PROBE_WORDS]) for a in PROBE_WORDS]
        )
        self._wants_space = bool((pairs == alone[:, None] + spaced).all())
        self._may_cut = self._wants_space or bool(
            (pairs == alone[:, None] + alone).all()
        )
        self._cache = FragmentCache(self._encode)

    def _encode(self, fragments: pa.Array, opens_text: bool) -> pa.Array:
        skipped = 0 if opens_text or self._wants_space else 1
        lengths = []
        for part in slice_by_text_bytes(fragments, _BYTES_PER_CALL):
            texts = [
                it[skipped:].decode(errors="replace")
                for it in fragments[part].to_pylist()
            ]
            # A fragment that is too long for one call is alone in its slice.
            if self._may_cut and len(texts) == 1:
                lengths.append(self._length_in_parts(texts[0]))
            else:
                lengths += self._lengths(texts)
        return pa.array(lengths, pa.int64())

    def _length_in_parts(self, text: str) -> int:
        """Neighbouring parts both hold their joint, whose tokens are then taken off once.

        That also cancels whatever the tokenizer adds or strips at the ends of a text.
        """
        total, start, position = 0, 0, _PART_CHARACTERS
        while joint := _SPLIT_POINT_PATTERN.search(text, position):
            if self._separates(joint):
                part, shared = self._lengths([text[start : joint.end()], joint[0]])
                total = total + part - shared
                start = joint.start()
            position = max(start + _PART_CHARACTERS, joint.end() + _CONTEXT_CHARACTERS)
        return total + self._lengths([text[start:]])[0]

    def _separates(self, joint: re.Match[str]) -> bool:
        """Whether a cut at a joint leaves the count of its surroundings as it is."""
        before = joint.string[joint.start() - _CONTEXT_CHARACTERS : joint.start()]
        after = joint.string[joint.end() : joint.end() + _CONTEXT_CHARACTERS]
        whole, left, right, shared = self._lengths(
            [before + joint[0] + after, before + joint[0], joint[0] + after, joint[0]]
        )
        return whole == left + right - shared

    def count(self, texts: pa.Array, batch_bytes: int) -> pa.Array:
        """The number of tokens in each text."""
        totals = np.zeros(len(texts), np.int64)
        for stretch in iter_fragment_batches(texts, batch_bytes, self._may_cut):
            np.add.at(totals, stretch.text, self._cache.values(stretch).to_numpy())
        return pa.array(totals)
