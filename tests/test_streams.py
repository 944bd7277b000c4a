"""Tests that streaming jobs match their reference SQL regardless of batching or interruptions."""

import os
import random
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ledgermill.catalog import load_sql
from ledgermill.streaming import messages, ranges, runner, xrp
from tests.odd_tables import build_edge_case_tables
from tests.samples import (
    SECONDS_PER_DAY,
    block,
    hbar,
    message,
    make_consensus_timestamp,
    write_tables,
)
from tests.support import assert_same_rows, query_sql, stop, to_sorted_tuples

STREAMS = [
    (xrp, "stream_first_seen", "xrp_transactions"),
    (xrp, "stream_network_usage", "xrp_transactions"),
    (messages, "stream_hedera_messages", "api_responses"),
    (ranges, "stream_ranges", "hbar_blocks"),
    (ranges, "stream_stellar_ranges", "xlm_ledgers"),
    (ranges, "stream_stellar_trades", "xlm_trades"),
]


def dying_before_the_commit(stream, handle, *arguments, **options):
    def process_batch_and_fail(batch_df, batch_id):
        handle(batch_df, batch_id)
        if batch_id == 1:
            stop()

    runner.run_stream(stream, process_batch_and_fail, *arguments, **options)


@pytest.mark.parametrize(
    ("module", "name", "table"), STREAMS, ids=[s[1] for s in STREAMS]
)
def test_stream_matches_sql_with_out_of_order_replayed_and_backdated_batches(
    spark, tmp_path, output, monkeypatch, module, name, table
):
    job = getattr(module, name)
    tables = build_edge_case_tables()
    rows = random.Random(7).sample(tables[table], len(tables[table]))
    source = write_tables(tmp_path / "source", **tables | {table: rows[0::3]})
    write_tables(Path(source), **{table: rows[1::3]})
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(module, "run_stream", dying_before_the_commit)
        job(spark, source, output, files_per_batch=1)

    write_tables(Path(source), **{table: rows[2::3]})
    one_year_ago = time.time() - 365 * SECONDS_PER_DAY
    os.utime(
        Path(source, f"{table}.parquet", "delivery-2.parquet"),
        (one_year_ago, one_year_ago),
    )
    result_df = job(spark, source, output, files_per_batch=1)
    assert_same_rows(result_df.toArrow(), query_sql(load_sql(name), source))


def test_state_is_stored_off_heap_on_cluster(spark, land, output, monkeypatch):
    monkeypatch.setattr(runner, "on_one_machine", lambda _: False)
    rows = build_edge_case_tables()["xrp_transactions"]
    for batch_rows in (rows[10:], rows[:10]):
        source = land(xrp_transactions=batch_rows)
        result_df = xrp.stream_first_seen(spark, source, output)
    assert_same_rows(
        result_df.toArrow(), query_sql(load_sql("stream_first_seen"), source)
    )
    assert list(Path(output).rglob("*.changelog"))


def test_range_is_published_after_chain_head_advances_and_accepts_late_blocks(
    spark, land, output
):
    source = land(
        hbar_transactions=[
            hbar(make_consensus_timestamp(second)) for second in (1, 2, 3600)
        ]
    )

    def ingest_and_get_published_blocks(*block_numbers):
        land(hbar_blocks=[block(number) for number in block_numbers])
        return to_sorted_tuples(
            ranges.stream_ranges(spark, source, output), "block_number"
        )

    assert ingest_and_get_published_blocks(2, 3600, 7198) == []
    assert ingest_and_get_published_blocks(7199) == [(2,)]
    assert ingest_and_get_published_blocks(1, 2) == [(1,), (2,)]
    assert to_sorted_tuples(
        spark.read.parquet(f"{output}/hedera_stream/blocks"), "number"
    ) == [(1,), (2,)]


def test_lower_attempt_replaces_stored_message(spark, land, output):
    # The truncated body is synthetic test data.
    malformed_response = message(
        make_consensus_timestamp(1), body='{"message":', attempt=1
    )
    initial_responses = [
        message(make_consensus_timestamp(1), "third", attempt=3),
        message(make_consensus_timestamp(2), "kept"),
    ]
    source = land(api_responses=initial_responses)
    messages.stream_hedera_messages(spark, source, output)
    land(
        api_responses=[
            malformed_response,
            message(make_consensus_timestamp(1), "second", attempt=2),
        ]
    )
    messages.stream_hedera_messages(spark, source, output)

    stream_dir = f"{output}/hedera_message_stream"
    stored_df = spark.read.parquet(f"{stream_dir}/messages")
    assert to_sorted_tuples(stored_df, "attempt", "message") == [
        (1, "kept"),
        (2, "second"),
    ]
    assert to_sorted_tuples(spark.read.parquet(f"{stream_dir}/quarantine"), "body") == [
        (malformed_response["body"],)
    ]
