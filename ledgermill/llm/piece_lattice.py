"""SentencePiece encoding as a Viterbi search, split into chunks that are solved independently.

Every piece that occurs in the text is a lattice node, and an encoding is a path through the
lattice. For a unigram model, the transition weight is the piece's score. A BPE model has no such
scores, but its encoding is the only path on which every adjacent pair of pieces is unchanged when
re-encoded in isolation. A BPE transition therefore has weight 0 if that holds and negative infinity
otherwise, so the best path is exactly the BPE result.

The *state* at a chunk boundary is the piece containing the preceding character. A chunk's *transfer
matrix* holds the best path weight from each entry state to each exit state. The max-plus product of
two such matrices is the transfer matrix of the concatenated chunks, and is associative.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import lru_cache, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from ledgermill.llm.piece_model import SPACE_MARK, PieceModel

_UNKNOWN_PENALTY = 10.0
_MAX_CACHED_STEPS = 1 << 17
_WORD_START_PATTERN = f"(?<=[^{SPACE_MARK}])(?={SPACE_MARK})"
_WHOLE_WORDS_PATTERN = re.compile(
    f"{_WORD_START_PATTERN}.*{_WORD_START_PATTERN}", re.DOTALL
)


class Chunk(NamedTuple):
    """The span ``text[start:stop]`` of normalized text, with one piece of context on each side."""

    text: str
    start: int
    stop: int


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two matrices in the max-plus semiring (max replaces sum, sum replaces product)."""
    return (left[:, :, None] + right[None]).max(axis=1)


def find_best_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the best path's entry state for each chunk, followed by the final exit state.

    Adjacent matrices are multiplied in a tree reduction. As the recursion unwinds, the entry and
    exit states of each product determine the state between its two factors.
    """
    if len(matrices) == 1:
        return [0, int(matrices[0][0].argmax())]
    pairs = [matrices[i : i + 2] for i in range(0, len(matrices), 2)]
    outer_states = find_best_states([reduce(max_plus, pair) for pair in pairs])
    states = outer_states[:1]
    for pair, (entry, exit_) in zip(pairs, pairwise(outer_states), strict=True):
        if len(pair) == 2:
            states.append(int((pair[0][entry] + pair[1][:, exit_]).argmax()))
        states.append(exit_)
    return states


class Lattice:
    """Computes transfer matrices and backtraces for chunks.

    All paths converge at word boundaries, so the whole words inside a chunk add the same weight to
    every entry of its matrix. Only the partial words at either end need to be searched.
    """

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._longest = max(map(len, model.ids))
        self._unknown_score = min(model.scores.values()) - _UNKNOWN_PENALTY
        self._step = lru_cache(_MAX_CACHED_STEPS)(
            self._merge_step if model.is_bpe else self._score_step
        )

    def chunks(self, text: str, chunk_size: int) -> list[Chunk]:
        """Split normalized text every ``chunk_size`` characters, ignoring word boundaries."""
        chunks = []
        for start in range(0, len(text), chunk_size):
            offset = max(0, start - self._longest)
            stop = min(start + chunk_size, len(text))
            chunks.append(
                Chunk(
                    text[offset : stop + self._longest], start - offset, stop - offset
                )
            )
        return chunks

    def transfer(self, chunk: Chunk) -> np.ndarray:
        """Compute the chunk's transfer matrix, up to an additive constant."""
        entries = self._states(chunk.text, chunk.start)
        exits = self._states(chunk.text, chunk.stop)
        prefix_weights = 0.0
        if words := self._whole_words(chunk):
            best_weights = self._sweep(chunk.text, entries, words.start())[
                words.start()
            ]
            prefix_weights = reduce(np.maximum, best_weights.values())[:, None]
            entries = [(words.end(),) * 2]
        best_weights = self._sweep(chunk.text, entries, chunk.stop)
        unreachable = np.full(len(entries), -np.inf)
        return prefix_weights + np.stack(
            [best_weights[end].get(start, unreachable) for start, end in exits], axis=1
        )

    def backtrace(
        self, chunk: Chunk, entry: int, exit_: int
    ) -> tuple[list[int], str, list[int]]:
        """Return the pieces starting in a chunk as (prefix ids, whole-word text, suffix ids)."""
        text = chunk.text
        first = self._states(text, chunk.start)[entry]
        last = self._states(text, chunk.stop)[exit_]
        if not (words := self._whole_words(chunk)):
            return self._path(text, first, chunk.stop, last), "", []
        return (
            self._path(text, first, words.start()),
            words[0][1:].replace(SPACE_MARK, " "),
            self._path(text, (words.end(),) * 2, chunk.stop, last),
        )

    def _whole_words(self, chunk: Chunk) -> re.Match | None:
        return _WHOLE_WORDS_PATTERN.search(*chunk) if self._model.splits_words else None

    def _score_step(self, _: str, piece: str) -> float:
        return self._model.scores.get(piece, self._unknown_score)

    def _merge_step(self, prev_piece: str, piece: str) -> float:
        symbols = list(prev_piece + piece)
        while len(symbols) > 1:
            scores = [
                self._model.scores.get(a + b, -np.inf) for a, b in pairwise(symbols)
            ]
            if max(scores) == -np.inf:
                break
            i = scores.index(max(scores))
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return (
            0.0
            if symbols == ([prev_piece, piece] if prev_piece else [piece])
            else -np.inf
        )

    def _ends(self, text: str, start: int) -> list[int]:
        """Return end offsets of the pieces at ``start``. An unknown character counts as a piece."""
        candidate_ends = range(start + 2, min(start + self._longest, len(text)) + 1)
        return [
            start + 1,
            *(end for end in candidate_ends if text[start:end] in self._model.ids),
        ]

    def _states(self, text: str, boundary: int) -> list[tuple[int, int]]:
        starts = range(max(0, boundary - self._longest), boundary)
        states = [
            (start, end)
            for start in starts
            for end in self._ends(text, start)
            if end >= boundary
        ]
        return states or [(0, 0)]

    def _sweep(
        self, text: str, entries: list[tuple[int, int]], stop: int
    ) -> dict[int, dict[int, np.ndarray]]:
        """Run the Viterbi forward pass over the pieces that start before ``stop``.

        Returns the best weight from each entry state to each piece, indexed as ``[end][start]``.
        """
        best_weights = defaultdict(dict)
        for (start, end), entry_mask in zip(
            entries, np.eye(len(entries), dtype=bool), strict=True
        ):
            best_weights[end][start] = np.where(entry_mask, 0.0, -np.inf)
        for start in range(min(best_weights), stop):
            for end in self._ends(text, start) if best_weights[start] else ():
                if candidates := self._ways(text, best_weights, start, end):
                    best_weights[end][start] = reduce(np.maximum, candidates.values())
        return best_weights

    def _ways(
        self,
        text: str,
        best_weights: dict[int, dict[int, np.ndarray]],
        start: int,
        end: int,
    ) -> dict[int, np.ndarray]:
        """Return the path weights to a piece, keyed by the start offset of each predecessor."""
        return {
            prev_start: weights + transition_weight
            for prev_start, weights in best_weights[start].items()
            if (
                transition_weight := self._step(text[prev_start:start], text[start:end])
            )
            > -np.inf
        }

    def _path(
        self,
        text: str,
        first: tuple[int, int],
        stop: int,
        last: tuple[int, int] | None = None,
    ) -> list[int]:
        """Return the token ids on the best path from ``first`` (exclusive) to ``last`` (inclusive).

        ``last`` defaults to the best state that ends at ``stop``.
        """

        def get_best_start(candidates: dict[int, np.ndarray]) -> int:
            return max(candidates, key=lambda start: candidates[start][0])

        best_weights = self._sweep(text, [first], stop)
        path = [last or (get_best_start(best_weights[stop]), stop)]
        while path[-1] != first:
            path.append(
                (get_best_start(self._ways(text, best_weights, *path[-1])), path[-1][0])
            )
        pieces = [text[start:end] for start, end in reversed(path)]
        return [token_id for pair in pairwise(pieces) for token_id in self._ids(*pair)]

    def _ids(self, prev_piece: str, piece: str) -> list[int]:
        """Return the token ids for a piece.

        Unknown characters use byte fallback if the model supports it. Otherwise, consecutive
        unknown characters collapse into a single unknown id.
        """
        model = self._model
        if piece in model.ids:
            return [model.ids[piece]]
        if model.byte_ids:
            return [model.byte_ids[byte] for byte in piece.encode()]
        return [model.unknown_id] if not prev_piece or prev_piece in model.ids else []
