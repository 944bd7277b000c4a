"""Tests for sink overwrite semantics, idempotency and recovery from interrupted writes."""

from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from ledgermill.plans.storage.bounds import Extent, compute_split_points
from ledgermill.sinks import runs, upsert
from ledgermill.sinks.csv import export_ranges
from ledgermill.sinks.manifest import Manifest
from ledgermill.sinks.ranges import (
    SplitPoints,
    append_missing,
    store_ranges,
    write_ranges,
)
from ledgermill.sinks.runs import RunTable
from ledgermill.sinks.tables import save_table
from ledgermill.sources.csv import read_nested_csv
from tests.odd_tables import EDGE_CASE_STRINGS
from tests.support import Stopped, list_data_files, create_df, stop, to_sorted_tuples

RANGE_SCHEMA = "range_start bigint, n bigint"


def test_write_overwrites_only_owned_ranges(spark, tmp_path):
    write_ranges(
        create_df(spark, RANGE_SCHEMA, [(0, 1), (10, 11), (20, 21)]),
        str(tmp_path),
        ["n"],
    )
    untouched_files = list_data_files(tmp_path / "range_start=0")
    owned_ranges_df = create_df(spark, "range_start bigint", [(10,), (20,), (30,)])
    stored_df = write_ranges(
        create_df(spark, RANGE_SCHEMA, [(10, 12)]),
        str(tmp_path),
        ["n"],
        owned_ranges_df,
    )
    assert to_sorted_tuples(stored_df) == [(0, 1), (10, 12)]
    assert list_data_files(tmp_path / "range_start=0") == untouched_files


def test_skewed_range_is_split_into_globally_sorted_files(spark, tmp_path):
    shuffled_col = (col("id") * 7919 % 5000).alias("n")
    df = spark.range(5000).select(
        lit(0).cast("bigint").alias("range_start"), shuffled_col
    )
    write_ranges(df, str(tmp_path), ["n"])
    parts = [
        pq.ParquetFile(path).read()["n"].to_pylist()
        for path in sorted(list_data_files(tmp_path))
    ]
    assert len(parts) > 1
    assert [n for part in parts for n in part] == list(range(5000))


def test_split_points_from_declared_counts_split_skewed_range_without_sampling(
    spark, tmp_path
):
    extents = [Extent(0, 0, 9, 1), Extent(10, 10, 19, 3_000_000), Extent(20, 20, 29, 1)]
    split_points = SplitPoints(col("n"), compute_split_points(extents, cores=2))
    df = create_df(
        spark, RANGE_SCHEMA, [(n // 10 * 10, n) for n in reversed(range(30))]
    )
    store_ranges(df, str(tmp_path), ["n"], owned=(), split=split_points)
    parts = [
        pq.ParquetFile(path).read()["n"].to_pylist()
        for path in sorted(list_data_files(tmp_path))
    ]
    assert [part[0] for part in parts] == [0, 10, 13, 16, 20]
    assert [n for part in parts for n in part] == list(range(30))


def test_write_evaluates_input_once(spark, output):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    df = create_df(spark, RANGE_SCHEMA, [(0, 1), (10, 11)])
    for write_count in (1, 2):
        write_ranges(df.mapInArrow(count_rows, RANGE_SCHEMA), output, ["n"], owned=df)
        assert row_counter.value == 2 * write_count


def test_empty_write_preserves_schema(spark, output):
    write_ranges(create_df(spark, RANGE_SCHEMA, []), output, ["n"])
    assert spark.read.parquet(output).columns == ["n", "range_start"]


def test_append_missing_is_idempotent(spark, output):
    append_missing(create_df(spark, RANGE_SCHEMA, [(0, 1)]), output, ["n"], {"0"})
    for _ in range(2):
        append_missing(
            create_df(spark, RANGE_SCHEMA, [(0, 1), (0, 2), (10, 11)]),
            output,
            ["n"],
            {"0", "10"},
        )
    assert to_sorted_tuples(spark.read.parquet(output), "n") == [(1,), (2,), (11,)]


def test_append_does_not_commit_task_output_from_killed_job(spark, output):
    df = create_df(spark, RANGE_SCHEMA, [(0, 1)])
    orphaned_task_path = f"{output}/_temporary/0/task_202401010000_0001_m_000000"
    df.write.parquet(orphaned_task_path, partitionBy="range_start")
    append_missing(df, output, ["n"], {"0"})
    assert spark.read.parquet(output).count() == 1


def test_write_leaves_session_config_unchanged(spark, output):
    original_conf = spark.conf.getAll
    write_ranges(create_df(spark, RANGE_SCHEMA, [(0, 1)]), output, ["n"])
    assert spark.conf.getAll == original_conf


def test_manifest_marks_range_unfinished_after_interrupted_rerun(spark, output):
    ranges_df = create_df(spark, "range_start bigint", [(0,), (10,)])
    with Manifest(spark, output).writing(ranges_df):
        pass
    with pytest.raises(Stopped), Manifest(spark, output).writing(
        ranges_df.filter("range_start = 10")
    ):
        stop()
    assert to_sorted_tuples(Manifest(spark, output).done()) == [(0, 1)]
    assert to_sorted_tuples(Manifest(spark, output).unfinished(ranges_df)) == [(10,)]


def test_run_table_ignores_uncommitted_runs_and_never_overwrites_committed_runs(
    spark, output
):
    table = RunTable(spark, output, "key string, value int", key="key")
    table.write(1, create_df(spark, table.schema, [("a", 1), ("b", 1)]))
    table.write(2, create_df(spark, table.schema, [("a", 9), ("leftover", 9)]))
    Path(output, "run=2", "_SUCCESS").unlink()
    assert to_sorted_tuples(table.read()) == [("a", 1), ("b", 1)]

    table.write(2, create_df(spark, table.schema, [("a", None)]))
    table.write(2, create_df(spark, table.schema, [("a", 3)]))
    assert to_sorted_tuples(table.read()) == [("a", None), ("b", 1)]
    assert to_sorted_tuples(table.read(before=2)) == [("a", 1), ("b", 1)]


@pytest.mark.parametrize(("key", "earlier"), [("key", []), (None, [("b", 1)])])
def test_run_table_skips_runs_before_latest_snapshot(
    spark, output, monkeypatch, key, earlier
):
    monkeypatch.setattr(runs, "SNAPSHOT_EVERY", 2)
    table = RunTable(spark, output, "key string, value int", key=key)
    table.write(1, create_df(spark, table.schema, [("a", 1), ("b", 1)]))
    table.write(7, create_df(spark, table.schema, [("b", 2)]))
    table.write(9, create_df(spark, table.schema, [("c", 3)]))
    assert to_sorted_tuples(table.read()) == [("a", 1), *earlier, ("b", 2), ("c", 3)]
    assert not any("run=1/" in path for path in table.read().inputFiles())
    assert to_sorted_tuples(table.read(before=7)) == [("a", 1), ("b", 1)]


def test_upsert_recovers_from_failure_after_clearing_partition(
    spark, output, monkeypatch
):
    def upsert_batch(batch_id, data):
        df = create_df(spark, "key string, rank int, day int", data)
        upsert.upsert_by_lowest_rank(
            df, f"{output}/t", "key", "rank", "day", f"{output}/redo/{batch_id}"
        )

    def clear_partition_and_fail(df, path, *_):
        save_table(df.drop("day").limit(0), f"{path}/day=1")
        stop()

    upsert_batch(0, [("a", 3, 1), ("b", 1, 1), ("c", 1, 2)])
    untouched_files = list_data_files(Path(output, "t", "day=2"))
    second_batch = [("a", 2, 1), ("c", 5, 2), ("d", 1, 1)]
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(upsert, "replace_partitions", clear_partition_and_fail)
        upsert_batch(1, second_batch)
    for _ in range(2):
        upsert_batch(1, second_batch)
        stored_rows = to_sorted_tuples(spark.read.parquet(f"{output}/t"), "key", "rank")
        assert stored_rows == [("a", 2), ("b", 1), ("c", 1), ("d", 1)]
    assert list_data_files(Path(output, "t", "day=2")) == untouched_files


def test_csv_export_round_trips_all_values(spark, output):
    schema = "n int, range_start bigint, a struct<text: string, x: double>, texts array<string>"
    characters = ["", *'\\N", \t\r\n\0#\ufeff🪙']
    texts = [
        *EDGE_CASE_STRINGS,
        *sorted(set(map("".join, product(characters, repeat=3)))),
    ]
    data = [
        (n, n % 2, {"text": text, "x": n / 7}, [text]) for n, text in enumerate(texts)
    ]
    df = create_df(spark, schema, [*data, (-1, 0, None, None), (-2, 0, None, [])])
    export_ranges(df, output, ["n"])
    row_pairs = zip(
        to_sorted_tuples(df),
        to_sorted_tuples(read_nested_csv(spark, output, df.schema)),
        strict=True,
    )
    assert [
        (expected, actual) for expected, actual in row_pairs if expected != actual
    ] == []


def test_csv_export_uses_dotted_headers_and_overwrites_by_range(spark, tmp_path):
    schema = "range_start bigint, n int, a struct<b: int>"
    export_ranges(
        create_df(spark, schema, [(0, 1, {"b": 2}), (10, 3, None)]),
        str(tmp_path),
        ["n"],
    )
    export_ranges(create_df(spark, schema, [(10, 4, None)]), str(tmp_path), ["n"])
    contents = [path.read_text() for path in sorted(list_data_files(tmp_path))]
    assert contents == ["n,a.b\n1,2\n", "n,a.b\n4,\\N\n"]
