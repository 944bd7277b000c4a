"""Text splitting at token boundaries, so that each distinct fragment is encoded only once.

In common tokenizers, tokens never span word boundaries. A text can therefore be split at a single
space between two visible characters, and its tokens are the concatenated tokens of its fragments.
"""

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgermill.llm.arrays import build_binary_array, flat_bytes

# Varied sample words used to check whether a tokenizer can safely encode fragments separately.
PROBE_WORDS = (
    "It's",
    "the",
    "3rd",
    "of",
    "12,345",
    "naïve",
    "“words”",
    "—",
    "东京",
    "(a)",
    "end.",
)

_MAX_TOKENIZER_BYTES = 256 << 20
_MAX_CACHED_FRAGMENTS = 1_000_000
_MAX_CACHED_BYTES = 64 << 20
_SCAN_BYTES = 1 << 20
# UTF-8 lead bytes of the blocks containing Unicode spaces and SentencePiece's whitespace marker.
_TWO_BYTE_SPACE_LEAD = 0xC2
_THREE_BYTE_SPACE_LEADS = (0xE1, 0xE2, 0xE3, 0xEF)


def read_tokenizer(name: str, directory: str | None = None) -> bytes:
    """Read a tokenizer file after checking that it is small enough to broadcast.

    ``name`` is an absolute path or is relative to ``directory`` (default: ``$TOKENIZER_DIR``).
    """
    path = (
        Path(name)
        if os.path.isabs(name)
        else Path(directory or os.environ["TOKENIZER_DIR"], name)
    )
    if path.stat().st_size > _MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large to be a tokenizer.")
    return path.read_bytes()


def find_split_points(
    data: np.ndarray, offsets: np.ndarray, start: int, stop: int
) -> np.ndarray:
    """Find the spaces in ``data[start:stop]`` between two visible characters of the same text."""
    space_positions = np.flatnonzero(data[start:stop] == 0x20) + start
    text_boundaries = offsets[(offsets >= start) & (offsets <= stop)]
    space_positions = space_positions[
        ~np.isin(
            space_positions,
            np.concatenate([text_boundaries, text_boundaries - 1]),
            kind="table",
        )
    ]
    is_three_byte_space_lead = np.isin(np.arange(256), _THREE_BYTE_SPACE_LEADS)
    prev_byte = data[space_positions - 1]
    next_byte = data[space_positions + 1]
    is_safe = (
        (prev_byte > 0x20)
        & (prev_byte != 0x7F)
        & (next_byte > 0x20)
        & (next_byte != 0x7F)
    )
    is_safe &= (next_byte != _TWO_BYTE_SPACE_LEAD) & (
        data[space_positions - 2] != _TWO_BYTE_SPACE_LEAD
    )
    is_safe &= (
        ~is_three_byte_space_lead[next_byte]
        & ~is_three_byte_space_lead[data[space_positions - 3]]
    )
    return space_positions[is_safe]


class FragmentBatch(NamedTuple):
    """Consecutive fragments. All but the first of each text start with the delimiting space."""

    fragments: pa.Array
    text: np.ndarray
    opens_text: np.ndarray


def iter_fragment_batches(
    texts: pa.Array, batch_bytes: int, split_on_spaces: bool = True
) -> Iterator[FragmentBatch]:
    """Yield fragments in batches of about ``batch_bytes``. A long text can span several batches."""
    data, offsets = flat_bytes(texts)
    start = 0
    while start < len(data):
        stop = _find_next_boundary(
            data, offsets, min(start + batch_bytes, len(data)), split_on_spaces
        )
        starts = np.union1d(offsets[(offsets > start) & (offsets < stop)], [start])
        if split_on_spaces:
            starts = np.sort(
                np.concatenate(
                    [starts, find_split_points(data, offsets, start + 1, stop)]
                )
            )
        text_idx = np.searchsorted(offsets, starts, "right") - 1
        fragments = build_binary_array(
            data[start:stop], np.append(starts, stop) - start
        )
        yield FragmentBatch(fragments, text_idx, starts == offsets[text_idx])
        start = stop


def _find_next_boundary(
    data: np.ndarray, offsets: np.ndarray, position: int, split_on_spaces: bool
) -> int:
    text_end = int(offsets[np.searchsorted(offsets, position)])
    for start in range(
        position, text_end if split_on_spaces else position, _SCAN_BYTES
    ):
        split_points = find_split_points(
            data, offsets, start, min(start + _SCAN_BYTES, text_end)
        )
        if len(split_points):
            return int(split_points[0])
    return text_end


class FragmentCache:
    """Size-bounded cache of encoder output, keyed by fragment.

    ``encode(fragments, opens_text)`` returns one value per fragment.
    """

    def __init__(self, encode: Callable[[pa.Array, bool], pa.Array]) -> None:
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._fragments = pa.array([], pa.binary())
        self._values = self._encode(self._fragments, False)

    def values(self, batch: FragmentBatch) -> pa.Array:
        """Return the encoded value of every fragment in the batch."""
        cache_bytes = self._fragments.nbytes + self._values.nbytes
        if (
            len(self._fragments) > _MAX_CACHED_FRAGMENTS
            or cache_bytes > _MAX_CACHED_BYTES
        ):
            self._forget()
        continuations = batch.fragments.filter(~batch.opens_text).dictionary_encode()
        cache_indices = (
            pc.index_in(continuations.dictionary, self._fragments)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        cache_misses = continuations.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._fragments) + np.arange(
            len(cache_misses)
        )
        self._fragments = pa.concat_arrays([self._fragments, cache_misses])
        self._values = pa.concat_arrays(
            [self._values, self._encode(cache_misses, False)]
        )

        leading_values = self._encode(batch.fragments.filter(batch.opens_text), True)
        value_indices = np.empty(len(batch.fragments), np.int64)
        value_indices[~batch.opens_text] = cache_indices[
            continuations.indices.to_numpy()
        ]
        value_indices[batch.opens_text] = len(self._values) + np.arange(
            len(leading_values)
        )
        return pa.concat_arrays([self._values, leading_values]).take(value_indices)
