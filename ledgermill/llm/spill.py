"""An append-only buffer and a priority queue of Arrow rows that spill to disk when full."""

import uuid
from collections.abc import Iterable, Iterator
from functools import cached_property
from typing import Any, Self
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem

_MAX_RUNS = 16


class SpillManager:
    """Context manager that tracks a task's spill files in a shared folder and deletes them on exit.

    Each buffer or queue that uses it keeps about ``memory_bytes`` in memory. Files are written
    once and read sequentially, so any Arrow-supported filesystem works. A retried task writes its
    own files.
    """

    def __init__(self, folder: str, memory_bytes: int) -> None:
        self.memory_bytes = memory_bytes
        self.files_written = 0
        self._folder = folder
        self._paths: set[str] = set()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for path in list(self._paths):
            self.remove(path)

    @cached_property
    def _store(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(
            quote(self._folder.replace("s3a://", "s3://", 1), safe=":/@")
        )

    def write(self, pages: Iterable[pa.Table]) -> str:
        """Write one or more pages to a new spill file and return its path."""
        filesystem, folder = self._store
        path = f"{folder}/{uuid.uuid4().hex}.arrows"
        pages = iter(pages)
        page = next(pages)
        options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
        with filesystem.open_output_stream(path) as sink:
            self._paths.add(path)
            self.files_written += 1
            with pa.ipc.new_stream(sink, page.schema, options=options) as writer:
                while page is not None:
                    writer.write_table(page.combine_chunks())
                    page = next(pages, None)
        return path

    def read(self, path: str) -> Iterator[pa.Table]:
        """Yield the pages of a spill file one at a time."""
        with self._store[0].open_input_stream(path) as source:
            for page in pa.ipc.open_stream(source):
                yield pa.table(page)

    def remove(self, path: str) -> None:
        """Delete a spill file created by ``write``."""
        self._paths.remove(path)
        self._store[0].delete_file(path)


def _size(tables: list[pa.Table]) -> int:
    return sum(table.nbytes for table in tables)


class SpillBuffer:
    """An append-only buffer of pages that can be read in order any number of times."""

    def __init__(self, spill: SpillManager) -> None:
        self._spill = spill
        self._paths: list[str] = []
        self._held: list[pa.Table] = []

    def append(self, page: pa.Table) -> None:
        """Append a page, spilling to disk if the memory limit is exceeded."""
        self._held.append(page)
        if _size(self._held) > self._spill.memory_bytes:
            self._paths.append(self._spill.write(self._held))
            self._held = []

    def __iter__(self) -> Iterator[pa.Table]:
        for path in self._paths:
            yield from self._spill.read(path)
        yield from self._held


class _SortedRun:
    """A spill file of sorted rows, loaded into memory one page at a time."""

    def __init__(self, spill: SpillManager, blocks: Iterable[pa.Table]) -> None:
        self.rows = 0
        self._spill = spill
        self._path = spill.write(self._paged(blocks))
        self._pages = spill.read(self._path)
        self.page = next(self._pages)

    def _paged(self, blocks: Iterable[pa.Table]) -> Iterator[pa.Table]:
        for block in blocks:
            self.rows += len(block)
            page_rows = max(
                1, len(block) * self._spill.memory_bytes // (_MAX_RUNS * block.nbytes)
            )
            yield from (
                block.slice(start, page_rows)
                for start in range(0, len(block), page_rows)
            )

    def take(self, max_key: Any) -> pa.Table:
        """Remove and return the current page's rows with keys of at most ``max_key``."""
        n_rows = pc.sum(pc.less_equal(self.page["key"], max_key)).as_py()
        popped, self.page = self.page[:n_rows], self.page[n_rows:]
        self.rows -= n_rows
        if not self.rows:
            self._pages.close()
            self._spill.remove(self._path)
        elif not len(self.page):
            self.page = next(self._pages)
        return popped


class SpillQueue:
    """An external-memory priority queue of rows ordered by ``key``, pushed and popped in blocks.

    New rows are buffered unsorted in memory and spilled as a sorted run once they exceed the
    memory limit. When there are more than ``_MAX_RUNS`` runs, the shortest ones are merged.
    """

    def __init__(self, spill: SpillManager, runs: Iterable[_SortedRun] = ()) -> None:
        self._spill = spill
        self._runs = list(runs)
        self._waiting: list[pa.Table] = []

    def __len__(self) -> int:
        return sum(map(len, self._waiting)) + sum(run.rows for run in self._runs)

    def push(self, rows: pa.Table) -> None:
        """Add rows in any order."""
        if len(rows):
            self._waiting.append(rows)
        if _size(self._waiting) > self._spill.memory_bytes:
            self._runs.append(
                _SortedRun(self._spill, [_concat_and_sort(self._waiting)])
            )
            self._waiting = []
        if len(self._runs) > _MAX_RUNS:
            self._runs.sort(key=lambda run: run.rows)
            merge_queue = SpillQueue(self._spill, self._runs[: _MAX_RUNS // 2])
            self._runs[: _MAX_RUNS // 2] = [
                _SortedRun(self._spill, merge_queue.drain())
            ]

    def smallest(self) -> Any:
        """Return the smallest key. The queue must not be empty."""
        keys = [pc.min(rows["key"]) for rows in self._waiting]
        return min(
            key.as_py() for key in keys + [run.page["key"][0] for run in self._runs]
        )

    def pop(self, max_key: Any = None) -> pa.Table:
        """Remove and return the next sorted block of rows with keys of at most ``max_key``."""
        popped, upper_bound = [], None
        while self._runs and _size(popped) <= self._spill.memory_bytes // 2:
            upper_bound = min(run.page["key"][-1].as_py() for run in self._runs)
            upper_bound = upper_bound if max_key is None else min(upper_bound, max_key)
            popped += [run.take(upper_bound) for run in self._runs]
            self._runs = [run for run in self._runs if run.rows]
            if upper_bound == max_key:
                break
        upper_bound = upper_bound if self._runs else max_key
        buffered, self._waiting = self._waiting, []
        if buffered and upper_bound is not None:
            rows = pa.concat_tables(buffered).combine_chunks()
            in_range = pc.less_equal(rows["key"], upper_bound)
            buffered = [rows.filter(in_range)]
            self.push(rows.filter(pc.invert(in_range)))
        return _concat_and_sort(popped + buffered)

    def drain(self, max_key: Any = None) -> Iterator[pa.Table]:
        """Pop all rows, or only those with keys of at most ``max_key`` if it is given."""
        while len(self) and (max_key is None or self.smallest() <= max_key):
            yield self.pop(max_key)


def _concat_and_sort(tables: list[pa.Table]) -> pa.Table:
    rows = pa.concat_tables(tables).combine_chunks()
    keys = rows["key"].combine_chunks()
    if not pa.types.is_integer(keys.type):
        encoded_keys = keys.dictionary_encode()
        keys = pc.rank(encoded_keys.dictionary).take(encoded_keys.indices)
    return rows.take(np.argsort(keys.to_numpy()))
