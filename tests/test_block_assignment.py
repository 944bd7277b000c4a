"""Tests for block assignment edge cases and shuffle behavior. All rows are synthetic."""

import re

from ledgermill.plans.hedera.blocks import assign_blocks
from ledgermill.session import default_setting
from tests.samples import block, hbar, make_consensus_timestamp
from tests.support import to_sorted_tuples


def spanning(number, block_hash, first, last):
    bounds = {"from": first, "to": last}
    return block(0) | {"number": number, "hash": block_hash, "timestamp": bounds}


def test_block_hashes_are_not_shuffled_with_timestamps(spark, source, capsys):
    with default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assign_blocks(spark, source).explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    inputs_with_hash = [columns for columns in shuffle_inputs if "hash#" in columns]
    assert inputs_with_hash
    assert not any(
        "consensus_" in columns or "_cell" in columns for columns in inputs_with_hash
    )


def test_handles_duplicates_nulls_and_overlapping_blocks(spark, source, land):
    assert assign_blocks(spark, source).isEmpty()
    blocks = [
        spanning(1, "0xa", make_consensus_timestamp(1), make_consensus_timestamp(3)),
        spanning(2, None, make_consensus_timestamp(3), make_consensus_timestamp(4)),
        spanning(None, "0xc", make_consensus_timestamp(6), make_consensus_timestamp(7)),
        spanning(4, "0xd", None, make_consensus_timestamp(9)),
    ]
    expected = [
        (None, "timeless", None, None, None),
        (make_consensus_timestamp(1).partition(".")[0], "short", 1, "0xa", 0),
        (make_consensus_timestamp(1), None, 1, "0xa", 0),
        (make_consensus_timestamp(1), "first", 1, "0xa", 0),
        (make_consensus_timestamp(2), "second", 1, "0xa", 1),
        (make_consensus_timestamp(3), "shared", 1, "0xa", 2),
        (make_consensus_timestamp(3), "shared", 2, None, 0),
        (make_consensus_timestamp(5), "between", None, None, None),
        (make_consensus_timestamp(6), "unnumbered", None, "0xc", None),
        (make_consensus_timestamp(9), "unbounded", None, None, None),
        ("soon", "malformed", None, None, None),
    ]
    transactions = [
        hbar(make_consensus_timestamp(0))
        | {"consensus_timestamp": timestamp, "transaction_id": transaction_id}
        for timestamp, transaction_id, *_ in expected
    ]
    land(hbar_blocks=blocks * 2, hbar_transactions=transactions * 2)
    assert to_sorted_tuples(assign_blocks(spark, source)) == expected
