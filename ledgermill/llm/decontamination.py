"""Benchmark decontamination with suffix arrays over the training text.

Each task splits its documents into shards and builds a word-level suffix array per shard. Every
benchmark suffix is then looked up by binary search. Hits that are consecutive in both texts are
merged into maximal exact matches. The corpus is scanned in place, without a shuffle.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from ledgermill.llm.arrays import (
    slice_by_weight,
    build_list_array,
    get_parent_indices,
    ranges,
    argsort_suffixes,
    slice_by_text_bytes,
)
from ledgermill.llm.frames import (
    ROW_KEY,
    get_unused_column_name,
    let,
    row_key,
    store,
    to_utf8_bytes,
    with_struct_fields,
    with_lookup_columns,
)
from ledgermill.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts, split_words

_MATCH_FIELDS = ("first_word", "n_words", "item_id", "item_word")
_MATCHES_SCHEMA = "array<struct<first_word: bigint, n_words: bigint, item_id: string, item_word: bigint>>"
_HIT_BATCH_SIZE = 1 << 20


def find_benchmark_matches(
    docs: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Add the exact matches between each document's ``text`` and the items (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    A match spans at least ``window`` words, or all of a shorter item. Added columns:

    - ``n_words``: the document's word count.
    - ``matches``: all maximal matches, sorted by position, each with its ``first_word`` offset in
      the document, its ``n_words``, its ``item_id`` as a string and its ``item_word`` offset.
    - ``n_hit``: the number of words covered by any match.
    - ``longest_match``: the word count of the longest match, or 0.

    The benchmark is broadcast in blocks of about ``block_bytes``, with one pass per block. Each row
    is evaluated independently, regardless of its id. Texts and items without words never match,
    items are deduplicated, and an item with a null id produces matches with a null ``item_id``.
    """
    block_results = [
        _find_matches(docs, block, window, shard_bytes)
        for block in _iter_benchmark_blocks(benchmark_df, block_bytes)
    ]
    result_df = with_struct_fields(docs, block_results[0])
    matches = col("matches")
    if block_results[1:]:
        extra_matches_column = get_unused_column_name(result_df, "more_matches")
        block_dfs = [
            store(docs.select(*row_key("text"), explode(result.matches)))
            for result in block_results[1:]
        ]
        extra_matches_df = (
            reduce(DataFrame.union, block_dfs)
            .groupBy(*ROW_KEY)
            .agg(collect_set("col").alias(extra_matches_column))
        )
        result_df = with_lookup_columns(
            result_df, row_key("text"), extra_matches_df, ROW_KEY
        )
        result_df = result_df.withColumn(
            "matches", coalesce(concat(matches, extra_matches_column), matches)
        ).drop(extra_matches_column)
    longest_match = coalesce(array_max(matches["n_words"]), lit(0))
    result_df = result_df.withColumn(
        "matches", let(sort_array(matches), _deduplicate_sorted)
    )
    return result_df.withColumns(
        {"n_hit": _count_covered_words(matches), "longest_match": longest_match}
    )


def drop_contaminated(
    docs: DataFrame, benchmark_df: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that have no match in ``find_benchmark_matches``."""
    wrapped_df = docs.select(struct("*").alias("row"), "text")
    annotated_df = find_benchmark_matches(wrapped_df, benchmark_df, window)
    return annotated_df.filter(size("matches") == 0).select("row.*")


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    items_df = benchmark_df.select(
        col("item_id").cast("string"), to_utf8_bytes("text").alias("text")
    ).distinct()
    item_bytes = octet_length("text") + coalesce(octet_length("item_id"), lit(0))
    n_blocks = (items_df.agg(F.sum(item_bytes)).first()[0] or 0) // block_bytes + 1
    for block_idx in range(n_blocks):
        yield items_df.filter(
            pmod(xxhash64("item_id", "text"), n_blocks) == block_idx
        ).toArrow()


def _deduplicate_sorted(ordered: Column) -> Column:
    """Deduplicate a sorted array. ``array_distinct`` would compare all pairs of structs."""
    return F.filter(
        ordered, lambda match, idx: ~match.eqNullSafe(get(ordered, idx - 1))
    )


def _count_covered_words(matches: Column) -> Column:
    def merge_interval(acc: Column, match: Column) -> Column:
        max_end = greatest(acc.reach, match.first_word + match.n_words)
        n_new_words = max_end - greatest(acc.reach, match.first_word)
        return struct(
            (acc.covered + n_new_words).alias("covered"), max_end.alias("reach")
        )

    zero = lit(0).cast("bigint")
    return aggregate(
        matches, struct(zero.alias("covered"), zero.alias("reach")), merge_interval
    ).covered


def _find_matches(
    docs: DataFrame, items: pa.Table, window: int, shard_bytes: int
) -> Column:
    broadcast_items = docs.sparkSession.sparkContext.broadcast(items)

    @arrow_udf(f"struct<n_words: bigint, matches: {_MATCHES_SCHEMA}>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        queries = _build_benchmark_suffixes(broadcast_items.value, window)
        for texts in batches:
            shards = (
                _Shard(texts[shard_slice])
                for shard_slice in slice_by_text_bytes(texts, shard_bytes)
            )
            yield pa.concat_arrays([shard.search(queries, window) for shard in shards])

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it again.
    return search.asNondeterministic()(to_utf8_bytes("text"))


class _BenchmarkSuffixes(NamedTuple):
    """Benchmark item suffixes long enough to match, each with its minimum match length in words."""

    item_ids: pa.Array
    words: TokenizedTexts
    item: np.ndarray
    start: np.ndarray
    needed: np.ndarray


def _build_benchmark_suffixes(items: pa.Table, window: int) -> _BenchmarkSuffixes:
    words = split_words(items["text"].combine_chunks(), ALPHANUMERIC_TABLE)
    lengths = np.diff(words.bounds)
    min_lengths = np.minimum(lengths, window)
    suffix_counts = np.where(lengths > 0, lengths - min_lengths + 1, 0)
    item_idx = np.repeat(np.arange(len(suffix_counts)), suffix_counts)
    starts = ranges(words.bounds[:-1], suffix_counts)
    return _BenchmarkSuffixes(
        items["item_id"].combine_chunks(),
        words,
        item_idx,
        starts,
        min_lengths[item_idx],
    )


class _Shard:
    """Documents concatenated into one word id sequence, each terminated by a unique sentinel."""

    def __init__(self, texts: pa.Array) -> None:
        words = split_words(texts, ALPHANUMERIC_TABLE)
        sentinels = len(words.vocabulary) + np.arange(len(texts))
        self._vocabulary = words.vocabulary
        self._symbols = np.insert(words.ids, words.bounds[1:], sentinels)
        self._bounds = words.bounds + np.arange(len(texts) + 1)
        self._bits = max(1, int(self._symbols.max()).bit_length())
        self._head_words = min(62 // self._bits, len(self._symbols))
        self._heads = self._heads_of(self._symbols)

    def search(self, queries: _BenchmarkSuffixes, window: int) -> pa.Array:
        """Return the word count and benchmark matches of each document."""
        suffix_array = argsort_suffixes(self._heads, self._head_words, window)
        vocabulary_map = (
            pc.index_in(queries.words.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        query_symbols = vocabulary_map[queries.words.ids]
        low, high = self._ranges_of_heads(suffix_array, query_symbols, queries)
        low = self._bisect(
            suffix_array, query_symbols, queries, low, high, past_equal=False
        )
        high = self._bisect(
            suffix_array, query_symbols, queries, low, high, past_equal=True
        )

        start_hits = [np.empty((2, 0), np.int64)]
        end_hits = [np.empty((2, 0), np.int64)]
        for batch in slice_by_weight(high - low, _HIT_BATCH_SIZE):
            hit_counts = high[batch] - low[batch]
            query_idx = np.repeat(np.arange(batch.start, batch.stop), hit_counts)
            hits = np.stack([query_idx, suffix_array[ranges(low[batch], hit_counts)]])
            start_hits.append(hits[:, ~self._agrees(hits, -1, query_symbols, queries)])
            end_hits.append(
                hits[
                    :,
                    ~self._agrees(
                        hits, queries.needed[query_idx], query_symbols, queries
                    ),
                ]
            )
        (query_idx, positions), (last_query_idx, _) = _sort_by_alignment(
            start_hits
        ), _sort_by_alignment(end_hits)
        lengths = last_query_idx - query_idx + queries.needed[query_idx]
        positions, lengths, query_idx = np.stack([positions, lengths, query_idx])[
            :, np.argsort(positions)
        ]

        match_offsets = np.searchsorted(positions, self._bounds)
        item_idx = queries.item[query_idx]
        item_word = queries.start[query_idx] - queries.words.bounds[item_idx]
        fields = [
            positions - self._bounds[get_parent_indices(match_offsets)],
            lengths,
            queries.item_ids.take(item_idx),
            item_word,
        ]
        matches = build_list_array(
            pa.StructArray.from_arrays(fields, _MATCH_FIELDS), match_offsets
        )
        return pa.StructArray.from_arrays(
            [np.diff(self._bounds) - 1, matches], ["n_words", "matches"]
        )

    def _agrees(
        self,
        hits: np.ndarray,
        offset: np.ndarray | int,
        query_symbols: np.ndarray,
        queries: _BenchmarkSuffixes,
    ) -> np.ndarray:
        """Return whether item and document share the word at ``offset`` from each hit's start."""
        query_idx, positions = hits
        query_positions = queries.start[query_idx] + offset
        item_idx = queries.item[query_idx]
        item_offsets = queries.words.bounds
        in_item = (query_positions >= item_offsets[item_idx]) & (
            query_positions < item_offsets[item_idx + 1]
        )
        return in_item & (
            self._symbols[positions + offset]
            == query_symbols.take(query_positions, mode="clip")
        )

    def _heads_of(self, symbols: np.ndarray) -> np.ndarray:
        """Bit-pack the first few words of each suffix into an order-preserving integer key."""
        prefix_keys = symbols.astype(np.int64)
        for offset in range(1, self._head_words):
            prefix_keys <<= self._bits
            prefix_keys[:-offset] |= symbols[offset:]
        return prefix_keys

    def _ranges_of_heads(
        self,
        suffix_array: np.ndarray,
        query_symbols: np.ndarray,
        queries: _BenchmarkSuffixes,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Binary search the prefix keys for each query's candidate range, which is usually empty.

        Out-of-vocabulary words are packed as id 0. ``_bisect`` removes the false positives.
        """
        sorted_keys = self._heads[suffix_array]
        query_keys = self._heads_of(np.maximum(query_symbols, 0))[queries.start]
        wildcard_mask = (
            1 << self._bits * np.maximum(self._head_words - queries.needed, 0)
        ) - 1
        min_keys = query_keys & ~wildcard_mask
        max_keys = query_keys | wildcard_mask
        low = np.searchsorted(sorted_keys, min_keys)
        high = low.copy()
        is_candidate = sorted_keys.take(low, mode="clip") <= max_keys
        high[is_candidate] = np.searchsorted(
            sorted_keys, max_keys[is_candidate], "right"
        )
        return low, high

    def _bisect(
        self,
        suffix_array: np.ndarray,
        query_symbols: np.ndarray,
        queries: _BenchmarkSuffixes,
        low: np.ndarray,
        high: np.ndarray,
        past_equal: bool,
    ) -> np.ndarray:
        """Run a vectorized binary search within each query's range, comparing word by word."""
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            sign = self._compare(
                suffix_array[middle],
                query_symbols,
                queries.start[active],
                queries.needed[active],
            )
            search_right = sign <= 0 if past_equal else sign < 0
            low[active[search_right]] = middle[search_right] + 1
            high[active[~search_right]] = middle[~search_right]
        return low

    def _compare(
        self,
        positions: np.ndarray,
        query_symbols: np.ndarray,
        query_starts: np.ndarray,
        min_lengths: np.ndarray,
    ) -> np.ndarray:
        sign = np.zeros(len(positions), np.int64)
        active = np.arange(len(positions))
        depth = 0
        while len(active):
            sign[active] = (
                self._symbols[positions[active] + depth]
                - query_symbols[query_starts[active] + depth]
            )
            depth += 1
            active = active[(sign[active] == 0) & (min_lengths[active] > depth)]
        return sign


def _sort_by_alignment(hits: list[np.ndarray]) -> np.ndarray:
    """Sort hits by alignment diagonal so that the nth match start pairs with the nth match end."""
    query_idx, positions = all_hits = np.concatenate(hits, axis=1)
    return all_hits[:, np.lexsort((query_idx, positions - query_idx))]
