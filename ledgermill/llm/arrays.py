"""Executor-side NumPy and Arrow helpers for ragged arrays, stored as flat values plus offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and all rows that differ from the previous in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def get_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal rows."""
    return np.append(np.flatnonzero(mark_run_starts(*columns)), len(columns[0]))


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices of up to ``max_weight``. An oversized element gets its own slice."""
    cumulative_weights = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_weights, cumulative_weights[start] + max_weight, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of an Arrow text array, and the offsets of each text."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    is_large = pa.types.is_large_binary(texts.type) or pa.types.is_large_string(
        texts.type
    )
    _, raw_offsets, data = texts.buffers()
    raw_offsets = np.frombuffer(
        raw_offsets, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )
    offsets = raw_offsets[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_text_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of about ``target_bytes`` bytes of text."""
    return slice_by_weight(np.diff(flat_bytes(texts)[1]) + 1, target_bytes)


def build_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def build_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating null lists as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def argsort_suffixes(
    keys: np.ndarray, prefix_length: int = 1, depth: float = np.inf
) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorting on at least ``depth`` symbols.

    ``keys`` holds the sort key of the first ``prefix_length`` symbols of each suffix. The sequence
    must end in a unique sentinel. Each iteration sorts only the suffixes that are still tied.
    """
    suffix_array = np.argsort(keys)
    tied_indices = np.arange(len(keys))
    is_run_start = mark_run_starts(keys[suffix_array])
    rank = np.empty(len(keys), np.int32)
    while prefix_length < depth and not is_run_start.all():
        rank[suffix_array[tied_indices]] = np.maximum.accumulate(
            np.where(is_run_start, tied_indices, 0)
        )
        tied_indices = tied_indices[~(is_run_start & np.append(is_run_start[1:], True))]
        suffixes = suffix_array[tied_indices]
        rank_pairs = (
            rank[suffixes].astype(np.int64) << 32 | rank[suffixes + prefix_length]
        )
        pair_order = np.argsort(rank_pairs)
        suffix_array[tied_indices] = suffixes[pair_order]
        is_run_start = mark_run_starts(rank_pairs[pair_order])
        prefix_length *= 2
    return suffix_array
