"""Tests for external suffix sorting and substring deduplication against brute-force references."""

import hashlib
import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from ledgermill.llm import repeats
from ledgermill.llm.induced_sorting import iter_sorted_suffixes
from ledgermill.llm.queries import repeated_passages
from ledgermill.llm.repeats import remove_duplicate_substrings
from ledgermill.llm.spill import SpillManager, SpillQueue, SpillBuffer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    collect_sorted,
    generate_text,
    read_generated_rows,
    with_conflicting_columns,
)
from tests.support import create_df, to_sorted_tuples


def remove_repeats_brute_force(
    texts: list[str | None], min_bytes: int
) -> list[tuple[int, int, bytes]]:
    """Return the removed byte count, removed span count and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [text[start : start + min_bytes] for start in range(len(text) - min_bytes + 1)]
        for text in encoded
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for text, doc_windows in zip(encoded, windows, strict=True):
        removed_mask = np.zeros(len(text), bool)
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                removed_mask[start : start + min_bytes] = True
        remaining_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        results.append(
            (
                removed_mask.sum(),
                sum(flag for flag, _ in groupby(removed_mask.tolist())),
                remaining_bytes,
            )
        )
    return results


def test_spill_queue_merges_runs_in_sorted_order(tmp_path):
    keys = np.random.default_rng(0).integers(0, 5000, 20_000)
    with SpillManager(tmp_path.as_uri(), 4000) as spill:
        queue = SpillQueue(spill)
        for batch in np.split(keys, 100):
            queue.push(pa.table({"key": batch}))
        low_key_blocks = [rows["key"].to_numpy() for rows in queue.drain(99)]
        blocks = low_key_blocks + [rows["key"].to_numpy() for rows in queue.drain()]
    assert sum(map(len, low_key_blocks)) == np.count_nonzero(keys <= 99)
    assert (np.concatenate(blocks) == np.sort(keys)).all()
    assert max(block.nbytes for block in blocks) <= 3 * spill.memory_bytes
    assert spill.files_written > 30 and not list(tmp_path.iterdir())


@pytest.mark.parametrize("alphabet", [1, 2, 3, 200])
@pytest.mark.parametrize("memory_bytes", [3000, 1 << 20])
def test_suffix_and_lcp_arrays_match_brute_force(tmp_path, alphabet, memory_bytes):
    rng = random.Random(alphabet)
    strings = [
        rng.choices(range(1, alphabet + 1), k=rng.randrange(30)) for _ in range(20)
    ]
    strings += [
        [],
        strings[0],
        strings[1] * 4,
        sorted(strings[2]),
        sorted(strings[3])[::-1],
    ]
    with SpillManager(str(tmp_path), memory_bytes) as spill:
        buffer = SpillBuffer(spill)
        for batch_start in range(0, len(strings), 4):
            terminated = [
                [*string, 0] for string in strings[batch_start : batch_start + 4]
            ]
            buffer.append(
                pa.table({"symbols": pa.array(terminated, pa.list_(pa.int32()))})
            )
        positions, lcp = map(
            np.concatenate, zip(*iter_sorted_suffixes(buffer, spill), strict=True)
        )
    suffixes = [
        string[start:] for string in strings for start in range(len(string) + 1)
    ]
    actual = [suffixes[position] for position in positions]
    assert len(set(positions)) == len(actual)
    assert actual == sorted(filter(None, suffixes), reverse=True)
    assert lcp.tolist() == [
        len(commonprefix(pair)) for pair in zip([[], *actual], actual)
    ]
    assert (spill.files_written > 0) == (memory_bytes == 3000)


@pytest.mark.parametrize(
    "settings",
    [{}, {"crowd": 2, "shard_bytes": 4000, "memory_bytes": 30_000}],
    ids=["roomy", "tight"],
)
def test_substring_deduplication_matches_brute_force(spark, monkeypatch, settings):
    monkeypatch.setattr(repeats, "_PASSAGE_WINDOWS", 700)
    passage = generate_text(0, 40)
    long_text = generate_text(1, 3000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[5000:5100] + "|" + long_text[-40:],
        generate_text(2, 60),
        generate_text(2, 60),
    ]
    texts += [
        f"{generate_text(n, 9)}<{n}{passage[: 36 + n % 9]}{n}>{generate_text(-n, 9)}"
        for n in range(10, 40)
    ]
    texts += ["é" * 21 + "x", "è" * 20 + "x", "ab" * 20 + "a", "cd" * 21]
    rows = collect_sorted(
        remove_duplicate_substrings(documents(spark, texts), 40, **settings)
    )
    actual = [(row["n_removed"], len(row["spans"]), row["kept"]) for row in rows]
    assert actual == remove_repeats_brute_force(texts, 40)


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    duplicate_text = generate_text(1, 20)
    unique_text = generate_text(2, 20)
    rows = [
        (1, duplicate_text),
        (1, duplicate_text),
        (1, unique_text),
        (None, duplicate_text[:50] + "!"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows), "spans", "start", "kept"
    )
    result = remove_duplicate_substrings(docs, 40)
    assert to_sorted_tuples(result, "doc_id", "kept") == [
        (None, b"!"),
        (1, b""),
        (1, b""),
        (1, unique_text.encode()),
    ]
    assert_conflicting_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_duplicate_length_threshold_counts_bytes_not_words(spark, tmp_path):
    # Build pairs of equal-length synthetic texts that overlap only in a shared passage.
    short_passage = generate_text(1, 100)[:399]
    long_passage = generate_text(2, 100)[:400]
    single_word = "é" * 200
    assert len(short_passage.split()) > 60
    texts, expected = [], []
    for passage, is_removed in [
        ("", False),
        (short_passage, False),
        (long_passage, True),
        (single_word, True),
    ]:
        for delimiter in "<>":
            unique_text = generate_text(10 + len(texts), 200)[
                : 798 - len(passage.encode())
            ]
            prefix = unique_text[:100] + delimiter
            suffix = delimiter + unique_text[100:]
            texts.append(prefix + passage + suffix)
            expected_hash = hashlib.sha256(
                (prefix + suffix if is_removed else texts[-1]).encode()
            ).hexdigest()
            expected.append(
                (800, 400, 1, expected_hash)
                if is_removed
                else (800, 0, 0, expected_hash)
            )
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_sorted(repeated_passages(spark, str(tmp_path)))
    assert [tuple(row.values())[1:] for row in rows] == expected


def test_repeated_passages_query_matches_brute_force(spark, data_dir):
    texts = [row["text"] for row in read_generated_rows(data_dir, "documents")]
    rows = collect_sorted(repeated_passages(spark, str(data_dir / "sf0.001")))
    assert [tuple(row.values())[1:] for row in rows] == [
        (
            n_removed + len(remaining_bytes),
            n_removed,
            n_spans,
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for n_removed, n_spans, remaining_bytes in remove_repeats_brute_force(
            texts, 400
        )
    ]
