"""External-memory suffix and longest common prefix (LCP) array construction by induced sorting.

The method follows Nong, Zhang and Chan (2009) and Bingmann, Fischer and Osipov (2013). A suffix is
*S-type* if it is smaller than the next one in its string, and *L-type* otherwise. An S-type suffix
after an L-type one is *LMS* (leftmost S-type). The LMS substrings are sorted and named, and the
reduced strings of names are sorted recursively, which orders the LMS suffixes. An ascending pass
then induces the order of all L-type suffixes from the LMS suffixes, and a descending pass induces
the order of all S-type suffixes from the L-type ones.

There is no random access to the text. Each suffix is stored in a priority queue as a tuple holding
its preceding symbols and the data needed to compute the LCP with its neighbour. Memory use is
therefore limited to a few queues per recursion level, regardless of input size.

A *code* is twice a symbol, plus 1 if the suffix is S-type. It is the primary sort key.
"""

from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgermill.llm.arrays import (
    build_binary_array,
    lengths_to_offsets,
    flatten_lists,
    build_list_array,
    get_parent_indices,
    ranges,
    get_run_offsets,
    mark_run_starts,
    argsort_suffixes,
)
from ledgermill.llm.spill import SpillManager, SpillQueue, SpillBuffer

MAX_SYMBOLS = 1 << 30

_MAX_RANK = (1 << 32) - 1
_SENTINEL_CODE = (1 << 31) - 1


def iter_sorted_suffixes(
    strings: SpillBuffer, spill: SpillManager
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the generalized suffix array in descending order, in blocks of positions and LCPs.

    Each page of ``strings`` has a ``symbols`` column: lists of positive integers ending in a 0
    terminator. Positions are global offsets, terminators included, up to ``MAX_SYMBOLS``. Each LCP
    is relative to the previously yielded suffix and never extends past the end of a string.
    """
    ascending_queue = SpillQueue(spill)
    descending_queue = SpillQueue(spill)
    for lms_suffixes in _sort_lms_suffixes(strings, spill):
        ascending_queue.push(lms_suffixes)
    for block in _induce(ascending_queue):
        descending_queue.push(block.mirrored())
    for block in _induce(descending_queue):
        yield block.position[block.order], block.common


def _take_slices(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    return build_list_array(
        values[ranges(starts, stops - starts)], lengths_to_offsets(stops - starts)
    )


def _pack_keys(codes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    return codes.astype(np.int64) << 32 | ranks


def _build_suffix_tuples(
    keys: np.ndarray, codes: pa.Array, **int_fields: np.ndarray | int
) -> pa.Table:
    """Build queue tuples. ``codes`` lists the codes a suffix will induce, followed by its own.

    ``run`` is the run length of the suffix's first symbol. The LCP of two neighbours with the same
    code is the minimum of the first's ``until``, the second's ``since`` and the LCP minima of the
    blocks between their ``block`` numbers, plus one if they were induced.
    """
    int_fields = {"since": MAX_SYMBOLS, "block": 0} | int_fields
    columns = {
        name: np.full(len(keys), int_fields[name], np.int32)
        for name in sorted(int_fields)
    }
    return pa.table({"key": keys, "codes": codes, **columns})


class _Page(NamedTuple):
    """A page of strings with its LMS positions (``valleys``), which include the terminators."""

    codes: np.ndarray
    valleys: np.ndarray
    runs: np.ndarray
    is_closer: np.ndarray
    first_position: int
    first_valley: int

    def collect(self, queue: SpillQueue, *column_names: str) -> list[np.ndarray]:
        """Drain this page's columns from a queue keyed by LMS index, using 0 for terminators."""
        columns = [np.zeros(len(self.valleys), np.int32) for _ in column_names]
        for batch in queue.drain(self.first_valley + len(self.valleys) - 1):
            for column, name in zip(columns, column_names, strict=True):
                column[batch["key"].to_numpy() - self.first_valley] = batch[
                    name
                ].to_numpy()
        return columns


def _pages(strings: Iterable[pa.Table]) -> Iterator[_Page]:
    position = lms_offset = 0
    for page in strings:
        symbols, _ = flatten_lists(page["symbols"])
        run_offsets = get_run_offsets(symbols)
        run_symbols = symbols[run_offsets[:-1]]
        run_lengths = np.diff(run_offsets)
        is_s_type = np.repeat(
            np.append(run_symbols[:-1] < run_symbols[1:], True), run_lengths
        )
        lms_positions = np.flatnonzero(
            is_s_type & ~np.append(True, is_s_type[:-1]) | (symbols == 0)
        )
        is_terminator = symbols[lms_positions] == 0
        lms_runs = np.where(
            is_terminator,
            0,
            np.repeat(run_offsets[1:], run_lengths)[lms_positions] - lms_positions,
        )
        yield _Page(
            2 * symbols + is_s_type,
            lms_positions,
            lms_runs,
            is_terminator,
            position,
            lms_offset,
        )
        position = position + len(symbols)
        lms_offset = lms_offset + len(lms_positions)
        if position > MAX_SYMBOLS:
            raise ValueError(f"A shard may hold {MAX_SYMBOLS} symbols at most.")


def _name_lms_substrings(
    strings: SpillBuffer, spill: SpillManager
) -> SpillBuffer | None:
    """Return the reduced strings, with one name per LMS substring, or None if there are none."""
    substring_queue = SpillQueue(spill)
    name_queue = SpillQueue(spill)
    for page in _pages(strings):
        lms_indices = np.flatnonzero(~page.is_closer)
        lengths = page.valleys[lms_indices + 1] - page.valleys[lms_indices] + 1
        encoded = (
            page.codes[ranges(page.valleys[lms_indices], lengths)]
            .astype(">u4")
            .view(np.uint8)
        )
        keys = build_binary_array(encoded, 4 * lengths_to_offsets(lengths))
        substring_queue.push(
            pa.table({"key": keys, "valley": page.first_valley + lms_indices})
        )
    if not len(substring_queue):
        return None

    last_key, last_name = pa.array([b""]), 0
    for batch in substring_queue.drain():
        keys = batch["key"].combine_chunks()
        is_new = pc.not_equal(keys, pa.concat_arrays([last_key, keys[:-1]]))
        names = last_name + np.cumsum(
            is_new.to_numpy(zero_copy_only=False), dtype=np.int32
        )
        name_queue.push(pa.table({"key": batch["valley"], "name": names}))
        last_key, last_name = keys[-1:], names[-1]

    reduced_strings = SpillBuffer(spill)
    for page in _pages(strings):
        offsets = np.append(0, np.flatnonzero(page.is_closer) + 1)
        reduced_strings.append(
            pa.table(
                {
                    "symbols": build_list_array(
                        *page.collect(name_queue, "name"), offsets
                    )
                }
            )
        )
    return reduced_strings


def _rank_lms_suffixes(strings: SpillBuffer, spill: SpillManager) -> SpillQueue:
    """Compute each LMS suffix's descending rank and its LCP, in names, with both neighbours."""
    rank_queue = SpillQueue(spill)
    reduced_strings = _name_lms_substrings(strings, spill)
    if reduced_strings is None:
        return rank_queue
    lms_indices = lcp = np.empty(0, np.int32)
    rank_offset = 0
    sentinel_block = (np.zeros(1, np.int32),) * 2
    for block_indices, block_lcp in chain(
        iter_sorted_suffixes(reduced_strings, spill), [sentinel_block]
    ):
        lms_indices = np.append(lms_indices[-1:], block_indices)
        lcp = np.append(lcp[-1:], block_lcp)
        ranks = rank_offset + np.arange(len(lms_indices) - 1, dtype=np.int32)
        lcp_columns = {"above": lcp[:-1], "below": lcp[1:]}
        rank_queue.push(
            pa.table(
                {
                    "key": lms_indices[:-1].astype(np.int64),
                    "place": ranks,
                    **lcp_columns,
                }
            )
        )
        rank_offset += len(ranks)
    return rank_queue


def _sort_lms_suffixes(strings: SpillBuffer, spill: SpillManager) -> Iterator[pa.Table]:
    """Yield the LMS suffixes as queue tuples with their ranks and LCPs.

    The LCP of two neighbours covers their matching LMS substrings plus a prefix of the first pair
    that differs. Each tuple stores its mismatching substring for both neighbours, to be compared
    after sorting.
    """
    rank_queue = _rank_lms_suffixes(strings, spill)
    descending_queue = SpillQueue(spill)
    for page in _pages(strings):
        descending_ranks, lcp_above, lcp_below = page.collect(
            rank_queue, "place", "above", "below"
        )
        positions = page.valleys
        lms_indices = np.arange(len(page.valleys))
        symbols = page.codes >> 1
        ranks = np.where(
            page.is_closer,
            page.first_valley + lms_indices,
            MAX_SYMBOLS - descending_ranks,
        )
        ends = np.where(page.is_closer, positions, np.roll(positions + page.runs, -1))
        tuples = _build_suffix_tuples(
            ~_pack_keys(page.codes[positions], ranks),
            _take_slices(
                page.codes,
                np.append(0, (positions + page.is_closer)[:-1]),
                positions + 1,
            ),
            position=page.first_position + positions,
            run=page.runs,
            until=positions[lms_indices + lcp_above] - positions,
        )
        for name, mismatches in (
            ("above", lms_indices + lcp_above),
            ("below", lms_indices + lcp_below),
        ):
            tuples = tuples.append_column(
                name, _take_slices(symbols, positions[mismatches], ends[mismatches])
            )
        descending_queue.push(tuples)

    last_below = pa.array([[]], pa.list_(pa.int32()))
    for batch in descending_queue.drain():
        below = batch["below"].combine_chunks()
        partial_lcp = _compute_lcp_lengths(
            batch["above"], pa.concat_arrays([last_below, below[:-1]])
        )
        int_fields = {name: batch[name].to_numpy() for name in ("position", "run")}
        lcp = batch["until"].to_numpy() + partial_lcp
        yield _build_suffix_tuples(
            ~batch["key"].to_numpy(), batch["codes"], until=lcp, **int_fields
        )
        last_below = below[-1:]


def _compute_lcp_lengths(left: pa.Array, right: pa.Array) -> np.ndarray:
    (left, left_offsets), (right, right_offsets) = flatten_lists(left), flatten_lists(
        right
    )
    lcp = np.minimum(np.diff(left_offsets), np.diff(right_offsets))
    active, depth = np.flatnonzero(lcp), 0
    while len(active):
        is_mismatch = (
            left[left_offsets[active] + depth] != right[right_offsets[active] + depth]
        )
        lcp[active[is_mismatch]] = depth
        depth += 1
        active = active[lcp[active] > depth]
    return lcp


def _compute_range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of each ``values[start:stop]``, or ``MAX_SYMBOLS`` for an empty range."""
    minima = np.full(len(starts), MAX_SYMBOLS, np.int32)
    lengths, width = stops - starts, 1
    pending = np.flatnonzero(lengths > 0)
    while len(pending):
        fits = lengths[pending] < 2 * width
        ready, pending = pending[fits], pending[~fits]
        minima[ready] = np.minimum(values[starts[ready]], values[stops[ready] - width])
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
    return minima


def _induce(queue: SpillQueue) -> Iterator["_Block"]:
    """Pop suffixes in sorted order, pushing each one's text predecessor if its code is even.

    The descending pass uses complemented codes, so both passes share this logic.
    """
    last_tuple = None
    block_minima = []
    rank_offset = 0
    while len(queue):
        min_key = queue.smallest()
        same_symbol = (
            last_tuple is not None
            and min_key >> 33 == last_tuple["key"][0].as_py() >> 33
        )
        popped = queue.pop(min_key | _MAX_RANK if same_symbol else None)
        limit = (
            popped["key"][-1].as_py() >> 32
            if same_symbol or len(queue)
            else _SENTINEL_CODE
        )
        lcp = _propagate_lcp(
            pa.concat_tables([last_tuple, popped]) if same_symbol else popped,
            block_minima,
        )
        block = _Block(popped, lcp[-len(popped) :], limit, rank_offset)
        queue.push(block.induced_later(len(block_minima)))
        yield block
        block_minima.append(block.common.min())
        last_tuple = popped.take([len(popped) - 1])
        rank_offset = rank_offset + len(block.order)


def _propagate_lcp(tuples: pa.Table, block_minima: list[int]) -> np.ndarray:
    """Return the LCP of each sorted tuple with the previous one, or 0 for the first."""
    code = tuples["key"].to_numpy() >> 32
    run, since, until, block = (
        tuples[n].to_numpy() for n in ("run", "since", "until", "block")
    )
    range_minima = _compute_range_minima(
        np.array(block_minima, np.int32), block[:-1] + 1, block[1:]
    )
    same_code_lcp = np.minimum(np.minimum(until[:-1], since[1:]), range_minima) + (
        ~code[1:] & 1
    )
    same_symbol_lcp = np.minimum(run[:-1], run[1:]) * (code[:-1] >> 1 == code[1:] >> 1)
    return np.append(
        0, np.where(code[:-1] == code[1:], same_code_lcp, same_symbol_lcp)
    ).astype(np.int32)


class _Block:
    """A batch of popped suffixes plus the suffixes they induce with codes below ``limit``.

    Members are stored in text order, so a member with ``_depth`` above 0 is induced by the next
    one. ``order`` sorts them, and ``common`` holds the LCPs in that order. A block has induced
    members only if it starts a new symbol, so their inducers share no prefix with earlier suffixes.
    """

    def __init__(
        self, popped: pa.Table, popped_lcp: np.ndarray, limit: int, rank_offset: int
    ) -> None:
        self._placed = rank_offset
        self._codes, offsets = flatten_lists(popped["codes"])
        is_member = (self._codes & 1 == 0) & (self._codes < limit)
        is_member[offsets[1:] - 1] = True
        self._at = np.flatnonzero(is_member)
        self._tuple = get_parent_indices(offsets)[self._at]
        self._start = offsets[self._tuple]
        self._depth = (offsets[self._tuple + 1] - 1 - self._at).astype(np.int32)
        self._code = self._codes[self._at]
        self._run = self._runs(popped["run"].to_numpy())
        self.position = popped["position"].to_numpy()[self._tuple] - self._depth
        self.order = argsort_suffixes(
            _pack_keys(self._code, np.where(self._depth, _MAX_RANK, self._tuple))
        )
        self.common = self._common_prefixes(popped_lcp)

    def _runs(self, popped_runs: np.ndarray) -> np.ndarray:
        offsets = get_run_offsets(self._code >> 1, self._tuple)
        last_indices = offsets[1:] - 1
        ends = last_indices + np.where(
            self._depth[last_indices], 1, popped_runs[self._tuple[last_indices]]
        )
        return (np.repeat(ends, np.diff(offsets)) - np.arange(offsets[-1])).astype(
            np.int32
        )

    def _common_prefixes(self, popped_lcp: np.ndarray) -> np.ndarray:
        """Compute LCPs by following neighbours' inducers until a mismatch or a popped suffix."""
        lcp = np.zeros(len(self.order), np.int32)
        lcp[0] = popped_lcp[0]
        starts, stops = np.zeros((2, len(lcp)), np.int64)
        pairs = np.arange(1, len(lcp))
        lower = self.order[:-1]
        upper = self.order[1:]
        while len(pairs):
            code_xor = self._code[lower] ^ self._code[upper]
            type_mismatches = np.flatnonzero(code_xor == 1)
            lcp[pairs[type_mismatches]] += np.minimum(
                self._run[lower[type_mismatches]], self._run[upper[type_mismatches]]
            )
            was_popped = self._depth[upper] == 0
            both_popped = np.flatnonzero((code_xor == 0) & was_popped)
            starts[pairs[both_popped]] = self._tuple[lower[both_popped]] + 1
            stops[pairs[both_popped]] = self._tuple[upper[both_popped]] + 1
            active = np.flatnonzero((code_xor == 0) & ~was_popped)
            lcp[pairs[active]] += 1
            active = active[self._depth[lower[active]] > 0]
            pairs = pairs[active]
            lower = lower[active] + 1
            upper = upper[active] + 1
        return lcp + _compute_range_minima(popped_lcp, starts, stops) * (stops > 0)

    def _follows(self, members: np.ndarray, parity: int) -> np.ndarray:
        code_indices = self._at[members]
        return (code_indices > self._start[members]) & (
            self._codes[code_indices - 1] & 1 == parity
        )

    def induced_later(self, block_index: int) -> pa.Table:
        """Return queue tuples for the induced suffixes that sort after this block."""
        ranks = np.flatnonzero(mark_run_starts(self._tuple)[self.order])
        ranks = ranks[self._follows(self.order[ranks], 0)]
        keys = np.sort(_pack_keys(self._codes[self._at[self.order[ranks]] - 1], ranks))
        ranks = keys & _MAX_RANK
        is_bucket_start = mark_run_starts(keys >> 32)
        members = self.order[ranks]
        stops = np.where(
            np.roll(is_bucket_start, -1), len(self.order), np.roll(ranks, -1) + 1
        )
        return _build_suffix_tuples(
            keys + self._placed,
            _take_slices(self._codes, self._start[members], self._at[members]),
            position=self.position[members] - 1,
            run=1 + self._run[members] * (keys >> 33 == self._code[members] >> 1),
            since=np.where(
                is_bucket_start, np.minimum.accumulate(self.common)[ranks], MAX_SYMBOLS
            ),
            until=_compute_range_minima(self.common, ranks + 1, stops),
            block=block_index,
        )

    def mirrored(self) -> pa.Table:
        """Return an ascending block's L-type suffixes as queue tuples for the descending pass."""
        ranks = np.flatnonzero(self._code[self.order] & 1 == 0)
        members = self.order[ranks]
        code_indices = self._at[members]
        return _build_suffix_tuples(
            ~_pack_keys(self._code[members], self._placed + ranks),
            _take_slices(
                ~self._codes,
                np.where(self._follows(members, 1), self._start[members], code_indices),
                code_indices + 1,
            ),
            position=self.position[members],
            run=self._run[members],
            until=self.common[ranks],
        )
