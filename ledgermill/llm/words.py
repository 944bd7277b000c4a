"""Vectorized tokenization of text batches into word IDs, with no per-word Python loop."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgermill.llm.arrays import build_binary_array, lengths_to_offsets, flat_bytes

_SPACE = 0x20


def _build_translation_table(separators: Iterable[int]) -> bytes:
    separators = set(separators)
    return bytes(_SPACE if byte in separators else byte for byte in range(256)).lower()


# Tables for ``bytes.translate`` that lowercase ASCII letters and map separators to spaces.
NON_WHITESPACE_TABLE = _build_translation_table(b" \t\n\v\f\r")
ALPHANUMERIC_TABLE = _build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)
ALPHABETIC_TABLE = _build_translation_table(
    byte for byte in range(128) if not chr(byte).isalpha()
)


class TokenizedTexts(NamedTuple):
    """A batch of texts as dictionary-encoded words.

    ``ids[bounds[i]:bounds[i + 1]]`` holds the words of text ``i`` as indices into ``vocabulary``.
    """

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array


def find_word_spans(
    is_word_byte: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word. Spans never cross a text boundary."""
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[text_offsets] = False
    return (
        np.flatnonzero(is_word_byte & ~continues_word[:-1]),
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
    )


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    """Tokenize each text using one of this module's translation tables."""
    data, text_offsets = flat_bytes(texts)
    normalized = data.tobytes().translate(translation_table)
    starts, ends = find_word_spans(
        np.frombuffer(normalized, np.uint8) != _SPACE, text_offsets
    )
    words = build_binary_array(
        normalized.translate(None, b" "), lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return TokenizedTexts(
        words.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
        words.dictionary,
    )
