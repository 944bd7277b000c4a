"""Convert documents to sets of word n-grams (shingles), ordered by ascending document frequency.

Texts are read once and never shuffled. Each *block* of documents sends its distinct n-grams, as
8-byte entries, to the *buckets* that count them. Only n-grams shared by multiple documents are
sent back. Even the most common n-gram adds only one entry per block to its bucket, rather than one
per document.

N-grams are identified by 52-bit fingerprints. Collisions only matter within a pair of documents
being compared; for two 1,000-word documents, the probability is below one in a billion.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length
from xxhash import xxh3_64_intdigest

from ledgermill.llm.arrays import (
    slice_by_weight,
    build_binary_array,
    lengths_to_offsets,
    flat_bytes,
    build_list_array,
    ranges,
    get_run_offsets,
    mark_run_starts,
)
from ledgermill.llm.frames import to_utf8_bytes
from ledgermill.llm.words import NON_WHITESPACE_TABLE, split_words

_BLOCK_BYTES = 4 << 20
_BUCKET_TEXT_BYTES = 8 << 20
# The bits below an entry's fingerprint hold the document index if only one document in the block
# contains the n-gram. Otherwise they hold ``_DOCS_PER_BLOCK - 1`` plus the document count.
_DOC_INDEX_BITS = 12
_DOC_INDEX_MASK = np.uint64((1 << _DOC_INDEX_BITS) - 1)
_DOCS_PER_BLOCK = 1 << _DOC_INDEX_BITS - 1

# Messages carry entries to a bucket and back. Each block also emits a metadata message with its
# document IDs, their set sizes in ``counts``, and the (n-gram, document) pairs for n-grams shared
# within the block in ``entries``. Metadata uses a negative bucket ID and passes through unchanged.
_MESSAGE_SCHEMA = (
    "bucket int, block bigint, entries binary, counts binary, doc_ids array<bigint>"
)


def build_ordered_shingle_sets(
    docs: DataFrame, n: int, threshold: Fraction
) -> DataFrame:
    """Return each row's ``doc_id``, shingle set ``size`` and shared ``grams``, rarest first.

    N-grams unique to a row sort before the shared ones and are omitted. ``grams`` is empty if the
    row has too many unique n-grams to reach the similarity ``threshold`` with any other set.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"), to_utf8_bytes("text").alias("text")
    )
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = n_partitions * (n_bytes // (n_partitions * _BUCKET_TEXT_BYTES) + 1)

    def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            weights = np.maximum(
                np.diff(flat_bytes(batch["text"])[1]), _BLOCK_BYTES // _DOCS_PER_BLOCK
            )
            for chunk in slice_by_weight(weights, _BLOCK_BYTES):
                yield from _build_bucket_messages(
                    batch[chunk], next(block_ids), n, n_buckets
                )

    def assemble_sets(messages: pa.Table) -> pa.Table:
        return _assemble_shingle_sets(messages, threshold)

    # Sort so that a retried task builds the same blocks.
    bucket_messages = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        emit_messages, _MESSAGE_SCHEMA
    )
    # Buckets are few and equally sized, so hash partitioning would cause skew.
    partitioned = bucket_messages.repartitionById(n_partitions, "bucket")
    frequencies = partitioned.groupBy("bucket").applyInArrow(
        _count_document_frequencies, _MESSAGE_SCHEMA
    )
    return frequencies.groupBy("block").applyInArrow(
        assemble_sets, "doc_id bigint, size bigint, grams array<bigint>"
    )


def _entries(texts: pa.Array, n: int) -> np.ndarray:
    """Return the sorted, distinct (n-gram, document) pairs, each packed into 64 bits.

    A text with at least one but fewer than ``n`` words produces a single padded n-gram.
    """
    words = split_words(texts, NON_WHITESPACE_TABLE)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, words.vocabulary.to_pylist()), np.uint64
    )
    padded = np.insert(hashes[words.ids], np.repeat(words.bounds[1:], n - 1), 0)
    ngrams = padded[: len(padded) - n + 1].copy()
    for offset in range(1, n):
        ngrams ^= ngrams >> 29
        ngrams *= np.uint64(0x9E3779B97F4A7C15)
        ngrams += padded[offset : offset + len(ngrams)]
    lengths = np.diff(words.bounds)
    doc_indices = np.arange(len(texts))
    ngram_counts = np.maximum(lengths - n + 1, np.minimum(lengths, 1))
    ngrams = ngrams[ranges(words.bounds[:-1] + (n - 1) * doc_indices, ngram_counts)]
    entries = np.sort(
        ngrams & ~_DOC_INDEX_MASK
        | np.repeat(doc_indices.astype(np.uint64), ngram_counts)
    )
    return entries[mark_run_starts(entries)]


def _pack_binary(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    offsets = np.array([0, len(values)]) if offsets is None else offsets
    return build_binary_array(values.view(np.uint8), offsets * values.itemsize)


def _unpack_binary(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return flat_bytes(column.combine_chunks())[0].view(dtype)


def _build_bucket_messages(
    docs: pa.RecordBatch, block_id: int, n: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    def build_batch(buckets: np.ndarray, *columns: pa.Array) -> pa.RecordBatch:
        names = ["bucket", "block", "entries", "counts", "doc_ids"]
        return pa.record_batch(
            [buckets.astype(np.int32), np.full(len(buckets), block_id), *columns], names
        )

    entries = _entries(docs["text"], n)
    offsets = get_run_offsets(entries >> _DOC_INDEX_BITS)
    doc_counts = np.diff(offsets)
    set_sizes = np.bincount(
        (entries & _DOC_INDEX_MASK).astype(np.intp), minlength=len(docs)
    ).astype(np.uint32)
    doc_ids = build_list_array(docs["doc_id"], np.array([0, len(docs)]))
    multi_doc_entries = entries[np.repeat(doc_counts > 1, doc_counts)]
    metadata_bucket = ~(xxh3_64_intdigest(block_id.to_bytes(8)) % n_buckets)
    yield build_batch(
        np.array([metadata_bucket]),
        _pack_binary(multi_doc_entries),
        _pack_binary(set_sizes),
        doc_ids,
    )

    bucket_entries = entries[offsets[:-1]]
    bucket_entries = np.where(
        doc_counts > 1,
        bucket_entries & ~_DOC_INDEX_MASK
        | (doc_counts + _DOCS_PER_BLOCK - 1).astype(np.uint64),
        bucket_entries,
    )
    buckets = (bucket_entries >> 32) * np.uint64(n_buckets) >> 32
    offsets = get_run_offsets(buckets)
    null_columns = (
        pa.nulls(len(offsets) - 1, dtype) for dtype in (pa.binary(), doc_ids.type)
    )
    yield build_batch(
        buckets[offsets[:-1]], _pack_binary(bucket_entries, offsets), *null_columns
    )


def _count_document_frequencies(messages: pa.Table) -> pa.Table:
    """Filter a bucket's messages to shared n-grams and add their document frequencies."""
    if messages["bucket"][0].as_py() < 0:
        return messages
    data, offsets = flat_bytes(messages["entries"].combine_chunks())
    entries = data.view(np.uint64)
    order = np.argsort(entries)
    sorted_entries = entries[order]
    run_offsets = get_run_offsets(sorted_entries >> _DOC_INDEX_BITS)
    doc_counts = np.maximum(
        (sorted_entries & _DOC_INDEX_MASK).astype(np.int64) - _DOCS_PER_BLOCK + 1, 1
    )
    totals = np.minimum(
        np.diff(lengths_to_offsets(doc_counts)[run_offsets]), np.iinfo(np.uint32).max
    )
    frequencies = np.empty(len(entries), np.uint32)
    frequencies[order] = np.repeat(totals, np.diff(run_offsets))
    shared_indices = np.flatnonzero(frequencies > 1)
    offsets = np.searchsorted(shared_indices, offsets // entries.itemsize)
    response_columns = {
        "entries": _pack_binary(entries[shared_indices], offsets),
        "counts": _pack_binary(frequencies[shared_indices], offsets),
    }
    columns = {
        name: response_columns.get(name, messages[name])
        for name in messages.column_names
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)


def _assemble_shingle_sets(messages: pa.Table, threshold: Fraction) -> pa.Table:
    """Build each document's ordered shingle set from a block's metadata and bucket responses."""
    metadata = messages.filter(messages["doc_ids"].is_valid())
    responses = messages.filter(messages["doc_ids"].is_null())
    entries = _unpack_binary(responses["entries"], np.uint64)
    frequencies = _unpack_binary(responses["counts"], np.uint32)
    is_single_doc = entries & _DOC_INDEX_MASK < _DOCS_PER_BLOCK
    multi_doc_order = np.flatnonzero(~is_single_doc)[
        np.argsort(entries[~is_single_doc])
    ]
    multi_doc_entries = _unpack_binary(metadata["entries"], np.uint64)
    frequencies = np.append(
        frequencies[is_single_doc],
        frequencies[
            multi_doc_order[
                np.searchsorted(entries[multi_doc_order], multi_doc_entries)
            ]
        ],
    )
    entries = np.append(entries[is_single_doc], multi_doc_entries)

    set_sizes = _unpack_binary(metadata["counts"], np.uint32).astype(np.int64)
    doc_indices = (entries & _DOC_INDEX_MASK).astype(np.uint16)
    n_shared = np.bincount(doc_indices, minlength=len(set_sizes))
    n_shared[n_shared * threshold.denominator < set_sizes * threshold.numerator] = 0
    selected = np.flatnonzero(n_shared[doc_indices])
    selected = selected[
        np.lexsort((entries[selected], frequencies[selected], doc_indices[selected]))
    ]
    ngrams = build_list_array(
        (entries[selected] >> _DOC_INDEX_BITS).astype(np.int64),
        lengths_to_offsets(n_shared),
    )
    return pa.table(
        {"doc_id": metadata["doc_ids"][0].values, "size": set_sizes, "grams": ngrams}
    )
