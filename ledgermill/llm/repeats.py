"""Exact substring deduplication using sharded suffix arrays.

Identical substrings must land in the same shard, so each *window* of the minimum length is keyed
by an *anchor* (minimizer): the shorter substring within it that has the smallest hash. Identical
windows have identical anchors. Consecutive windows that share an anchor form a *segment*, and
segments are sharded by anchor.

Three optimizations keep shards small without changing the result:

1. Segments with a unique anchor cannot contain duplicates and are filtered out.
2. Identical segments are deduplicated before their bytes are shuffled, and are marked as
   duplicates in full.
3. Segments of a skewed anchor (one with many distinct segments, as in boilerplate) are split again
   with longer anchors. In the worst case the anchor grows to the full window, at which point
   step 2 resolves all remaining duplicates.

Each shard is then suffix-sorted in external memory. A window is a duplicate if the longest common
prefix (LCP) of its suffix and an adjacent one in the suffix array reaches the minimum length.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from ledgermill import files
from ledgermill.functions.columns import zero_if_null
from ledgermill.llm.arrays import (
    flat_bytes,
    flatten_lists,
    build_list_array,
    ranges,
    get_run_offsets,
    mark_run_starts,
    slice_by_text_bytes,
)
from ledgermill.llm.frames import (
    ROW_KEY,
    concat_binary,
    let,
    row_key,
    store,
    to_utf8_bytes,
    with_lookup_columns,
)
from ledgermill.llm.induced_sorting import iter_sorted_suffixes
from ledgermill.llm.spill import SpillManager, SpillQueue, SpillBuffer
from ledgermill.operators.keys import skew_safe_join, deduplicate_by_key
from ledgermill.workspace import create_scratch_folder

_PASSAGE_KEY = (*ROW_KEY, "offset")
_VARIANT_KEY = ("anchor", "digest")
_ROW_KEY_SCHEMA = "row_high bigint, row_low int"
_SEGMENT_SCHEMA = f"{_ROW_KEY_SCHEMA}, offset int, start int, end int, last_end int, anchor bigint, digest bigint"
_SPAN_SCHEMA = f"{_ROW_KEY_SCHEMA}, start int, end int"

_PASSAGE_WINDOWS = 1 << 20
_PAGE_BYTES = 1 << 17
_SLACK_DIVISOR = 8


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    shard_bytes: int = 1 << 18,
    memory_bytes: int = 16 << 20,
    crowd: int = 4096,
) -> DataFrame:
    """Remove substrings of ``text`` that are at least ``min_bytes`` long and occur more than once.

    All occurrences are removed, including the first and those within a single text. Adds ``spans``
    (maximal duplicate byte ranges, with zero-based ``start`` and exclusive ``end``), ``n_removed``
    (their total length) and ``kept`` (the remaining bytes). A span boundary may split a character,
    so ``kept`` is binary; use ``make_valid_utf8`` to convert it to text.

    A shard ends at an anchor boundary once it reaches ``shard_bytes``. Each sort queue buffers
    ``memory_bytes`` before spilling to the checkpoint folder. An anchor is treated as skewed if it
    has more than ``crowd`` distinct segments. These three settings do not affect the result.

    Nothing is removed from null, empty or short texts. Duplicate rows count as separate
    occurrences. ``doc_id`` is only used to distribute work, so it may be null or non-unique.
    """
    key = row_key("doc_id", "text")
    text = to_utf8_bytes("text")
    passages = docs.select(
        *key, inline(let(text, partial(_split_into_passages, min_bytes=min_bytes)))
    )
    duplicate_span_dfs = []
    candidate_dfs = []
    slack = min_bytes // 2
    while True:
        duplicate_spans, candidates = _deduplicate_segments(passages, min_bytes, slack)
        is_skewed = col("n_variants") > crowd if slack else lit(False)
        duplicate_span_dfs.append(duplicate_spans)
        candidate_dfs.append(candidates.filter(~is_skewed))
        passages = candidates.filter(is_skewed).select(
            *ROW_KEY, col("start").alias("offset"), "bytes"
        )
        if passages.isEmpty():
            break
        slack //= _SLACK_DIVISOR

    # Include the URI scheme so that tasks do not mistake the folder for a local path.
    (spill_folder,) = files.glob_paths(
        docs.sparkSession, create_scratch_folder(docs.sparkSession)
    )

    def find_duplicate_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, pages in groupby(
            _iter_shard_pages(batches, shard_bytes), lambda shard_page: shard_page[0]
        ):
            with SpillManager(spill_folder, memory_bytes) as spill:
                yield from _find_shard_duplicates(
                    (page for _, page in pages), min_bytes, spill
                )

    by_anchor = reduce(DataFrame.union, candidate_dfs).repartition("anchor")
    shard_spans = by_anchor.sortWithinPartitions("anchor").mapInArrow(
        find_duplicate_spans, _SPAN_SCHEMA
    )
    spans = store(
        _merge_spans(reduce(DataFrame.union, duplicate_span_dfs, shard_spans))
    )
    docs_with_spans = with_lookup_columns(docs, key, spans, ROW_KEY)
    docs_with_spans = docs_with_spans.withColumn("spans", coalesce("spans", array()))
    n_removed = aggregate(
        "spans", lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )
    return docs_with_spans.withColumns(
        {"n_removed": n_removed, "kept": _remove_spans(text, col("spans"))}
    )


def _split_into_passages(text: Column, min_bytes: int) -> Column:
    """Split text into bounded-size passages that overlap so each window lies in exactly one."""
    last_start = octet_length(text) - min_bytes
    offsets = when(last_start >= 0, sequence(lit(0), last_start, lit(_PASSAGE_WINDOWS)))

    def extract_passage(offset: Column) -> Column:
        passage = substring(text, offset + 1, _PASSAGE_WINDOWS + min_bytes - 1)
        return struct(offset.alias("offset"), passage.alias("bytes"))

    return transform(offsets, extract_passage)


def _deduplicate_segments(
    passages: DataFrame, min_bytes: int, slack: int
) -> tuple[DataFrame, DataFrame]:
    """Return the spans of exact duplicate segments and the candidates that need suffix sorting."""

    def segment_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = slice_by_text_bytes(batch["bytes"], _PAGE_BYTES)
            yield pa.concat_batches(
                [_build_segments(batch[chunk], min_bytes, slack) for chunk in chunks]
            )

    n_copies = F.sum(when(col("last_end") > col("end"), 2).otherwise(1)).alias("copies")
    segments = store(passages.mapInArrow(segment_passages, _SEGMENT_SCHEMA))
    shared_anchors = segments.groupBy("anchor").agg(n_copies).filter(col("copies") > 1)
    segments = store(skew_safe_join(segments, shared_anchors, ["anchor"], "left_semi"))

    # These columns are never null, so every first() takes its value from the same row.
    first_values = [
        F.first(name).alias(name) for name in (*_PASSAGE_KEY, "start", "end")
    ]
    variants = store(segments.groupBy(*_VARIANT_KEY).agg(n_copies, *first_values))
    duplicates = skew_safe_join(
        segments, variants.filter(col("copies") > 1), _VARIANT_KEY, "left_semi"
    )

    anchors = variants.groupBy("anchor").agg(
        count("*").alias("n_variants"), F.min("copies").alias("least")
    )
    anchors = anchors.filter((col("n_variants") > 1) & (col("least") == 1))
    start, end = col("start"), col("end")
    segment_bytes = substring("bytes", start - col("offset") + 1, end - start)
    candidates = passages.join(
        skew_safe_join(variants, anchors, ["anchor"]), list(_PASSAGE_KEY)
    )
    candidates = candidates.select(
        *ROW_KEY, "start", "anchor", "n_variants", segment_bytes.alias("bytes")
    )
    return (
        duplicates.select(*ROW_KEY, "start", col("last_end").alias("end")),
        store(deduplicate_by_key(candidates, [*ROW_KEY, "start"])),
    )


def _iter_doubling_shifts(length: int) -> Iterator[int]:
    """Yield the shifts that grow spans from 1 to ``length`` by combining two at each step."""
    span_length = 1
    while span_length < length:
        yield (shift := min(span_length, length - span_length))
        span_length += shift


def _find_anchor_positions(data: np.ndarray, min_bytes: int, slack: int) -> np.ndarray:
    """Return the start of each window's ``min_bytes - slack`` byte anchor, leftmost on ties."""
    hashes = data.astype(np.uint32)
    for shift in _iter_doubling_shifts(min_bytes - slack):
        hashes = hashes[:-shift] * np.uint32(0x9E3779B1) + hashes[shift:]
        hashes ^= hashes >> 15
    minimizers = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
    for shift in _iter_doubling_shifts(slack + 1):
        minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
    return minimizers & (1 << 31) - 1


def _build_segments(
    passages: pa.RecordBatch, min_bytes: int, slack: int
) -> pa.RecordBatch:
    """Segment passages, returning one row per run of identical segments, ending at ``last_end``."""
    data, offsets = flat_bytes(passages["bytes"])
    anchor_positions = _find_anchor_positions(data, min_bytes, slack)
    boundaries = offsets[1:-1]
    anchor_positions[
        ranges(boundaries - min_bytes + 1, np.full(len(boundaries), min_bytes - 1))
    ] = -1
    anchor_runs = get_run_offsets(anchor_positions)
    in_passage = anchor_positions[anchor_runs[:-1]] >= 0
    starts = anchor_runs[:-1][in_passage]
    ends = anchor_runs[1:][in_passage] + min_bytes - 1

    def hash_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        substrings = map(
            data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist())
        )
        return np.fromiter(
            map(xxh3_64_intdigest, substrings), np.uint64, len(starts)
        ).view(np.int64)

    passage_indices = np.searchsorted(offsets, starts, "right") - 1
    digests = hash_ranges(starts, ends)
    segment_runs = get_run_offsets(passage_indices, digests)
    first = segment_runs[:-1]
    last = segment_runs[1:] - 1
    passage_keys = passages.select(_PASSAGE_KEY).take(passage_indices[first])
    shift = passage_keys["offset"].to_numpy() - offsets[passage_indices[first]]
    anchor_starts = anchor_positions[starts[first]]
    span_columns = {"start": starts[first], "end": ends[first], "last_end": ends[last]}
    return pa.record_batch(
        {name: passage_keys[name] for name in _PASSAGE_KEY}
        | {
            name: (values + shift).astype(np.int32)
            for name, values in span_columns.items()
        }
        | {
            "anchor": hash_ranges(anchor_starts, anchor_starts + min_bytes - slack),
            "digest": digests[first],
        }
    )


def _iter_shard_pages(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(shard_id, page)`` pairs from batches of segments sorted by anchor."""
    shard_id, shard_size, last_anchor = 0, 0, None
    for batch in batches:
        for chunk in slice_by_text_bytes(
            batch["bytes"], min(_PAGE_BYTES, shard_bytes // 8)
        ):
            page = batch[chunk]
            if shard_size >= shard_bytes:
                n_same_anchor = np.count_nonzero(
                    page["anchor"].to_numpy() == last_anchor
                )
                if n_same_anchor:
                    yield shard_id, page[:n_same_anchor]
                if n_same_anchor == len(page):
                    continue
                shard_id = shard_id + 1
                shard_size = 0
                page = page[n_same_anchor:]
            shard_size = shard_size + page["bytes"].nbytes
            last_anchor = page["anchor"][-1].as_py()
            yield shard_id, page


def _find_shard_duplicates(
    pages: Iterable[pa.RecordBatch], min_bytes: int, spill: SpillManager
) -> Iterator[pa.RecordBatch]:
    segments = SpillBuffer(spill)
    duplicate_positions = SpillQueue(spill)
    for page in pages:
        data, offsets = flat_bytes(page["bytes"])
        symbols = np.insert(data.astype(np.int32) + 1, offsets[1:], 0)
        symbol_lists = build_list_array(symbols, offsets + np.arange(len(offsets)))
        segments.append(
            pa.table(page.select([*ROW_KEY, "start"])).append_column(
                "symbols", symbol_lists
            )
        )

    previous_position = 0
    for positions, lcp in iter_sorted_suffixes(segments, spill):
        adjacent_pairs = np.stack(
            [np.append(previous_position, positions[:-1]), positions]
        ).astype(np.int64)
        duplicate_positions.push(
            pa.table({"key": adjacent_pairs[:, lcp >= min_bytes].ravel()})
        )
        previous_position = positions[-1]

    page_start = 0
    for page in segments:
        _, offsets = flatten_lists(page["symbols"])
        is_duplicate = np.zeros(offsets[-1], bool)
        for rows in duplicate_positions.drain(page_start + len(is_duplicate) - 1):
            is_duplicate[rows["key"].to_numpy() - page_start] = True
        page_start += len(is_duplicate)
        # Terminators are never marked as duplicates, so every run ends within its segment.
        run_starts, run_ends = (
            np.flatnonzero(mark_run_starts(np.append(False, is_duplicate))[1:])
            .reshape(-1, 2)
            .T
        )
        segment_indices = np.searchsorted(offsets, run_starts, "right") - 1
        spans = page.select(ROW_KEY).take(segment_indices)
        shift = page["start"].to_numpy()[segment_indices] - offsets[segment_indices]
        spans = spans.append_column("start", pa.array(run_starts + shift, pa.int32()))
        ends = pa.array(run_ends + min_bytes - 1 + shift, pa.int32())
        yield from spans.append_column("end", ends).to_batches()


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans, returning one row per text with a ``spans`` array."""
    window = Window.partitionBy(*ROW_KEY).orderBy("start")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_spans = (
        spans.groupBy(*ROW_KEY, "start")
        .agg(F.max("end").alias("end"))
        .withColumn(
            "opens", zero_if_null((col("start") > previous_max_end).cast("int"))
        )
        .withColumn("run", F.sum("opens").over(window))
        .groupBy(*ROW_KEY, "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
    )
    return merged_spans.groupBy(*ROW_KEY).agg(
        sort_array(collect_list("span")).alias("spans")
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    gap_starts = array_prepend(spans["end"], 0)
    gap_ends = array_append(spans["start"], octet_length(text))

    def extract_gaps(full_text: Column) -> Column:
        return zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: substring(full_text, start + 1, end - start),
        )

    return concat_binary(let(text, extract_gaps))
