"""Tests for column expressions. The malformed values are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, unix_seconds

from ledgermill.chains import HEDERA, STELLAR
from ledgermill.functions.amounts import base_units_to_tokens, to_decimal
from ledgermill.functions.json import is_json_object, parse_json_object
from ledgermill.functions.times import (
    close_date,
    consensus_date,
    consensus_nanos,
    consensus_text,
    iso_date,
    parse_iso_hour,
)
from ledgermill.functions.tokens import (
    token_to_ledger_sequence,
    parse_paging_token,
    token_order,
)
from tests.samples import BASE_EPOCH_SECONDS
from tests.support import create_df


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", column_fn("value")).collect())


def test_consensus_nanos_is_exact_or_null(spark):
    expected = {
        "1700000000.000000001": 1_700_000_000_000_000_001,
        "12.5": 12_500_000_000,
        "0": 0,
        "9223372036.854775807": 2**63 - 1,
    }
    invalid_values = [
        "9223372036.854775808",
        "1.",
        ".5",
        "1.0000000001",
        "-1",
        "1e9",
        " 1",
        "1\n",
    ]
    expected |= dict.fromkeys([*invalid_values, None])
    assert evaluate(spark, consensus_nanos, expected) == expected


@given(st.lists(st.integers(0, 2**63 - 1), min_size=50))
def test_consensus_timestamp_round_trips_through_string(spark, timestamps):
    formatted = evaluate(spark, consensus_text, timestamps, "bigint")
    assert formatted == {ts: f"{ts // 10**9}.{ts % 10**9:09}" for ts in timestamps}
    assert evaluate(spark, consensus_nanos, formatted.values()) == {
        v: k for k, v in formatted.items()
    }


def test_close_date_accepts_only_valid_timestamps_in_exact_format(spark):
    expected = {
        "2024-Feb-29 23:59:59.999999999 UTC": date(2024, 2, 29),
        "2023-Dec-01 00:00:00 UTC": date(2023, 12, 1),
        "2023-May-31 00:00:00.1 UTC": date(2023, 5, 31),
    }
    invalid_values = [
        "2023-Feb-29 00:00:00 UTC",
        "2024-JAN-05 07:08:09 UTC",
        "2024-n,F-05 07:08:09 UTC",
        "2024-Jan-00 07:08:09 UTC",
        "2024-Jan-05 24:00:00 UTC",
        "2024-Jan-05 07:08:60 UTC",
        "2024-Jan-05 07:08:09. UTC",
        "2024-Jan-05 07:08:09.0000000000 UTC",
        "2024-Jan-05 07:08:09 UTC\n",
        "2024-01-05T07:08:09Z",
        "",
        None,
    ]
    expected |= dict.fromkeys(invalid_values)
    assert evaluate(spark, close_date, expected) == expected


def test_dates_and_hours_use_utc(spark):
    end_of_day = "2024-01-01T23:59:59Z"
    end_of_year = f"{BASE_EPOCH_SECONDS - 1}.999999999"
    assert evaluate(spark, iso_date, [end_of_day]) == {end_of_day: date(2024, 1, 1)}
    assert evaluate(spark, consensus_date, [end_of_year]) == {
        end_of_year: date(2023, 12, 31)
    }
    hours = evaluate(
        spark, lambda column: unix_seconds(parse_iso_hour(column)), [end_of_day]
    )
    assert hours == {end_of_day: BASE_EPOCH_SECONDS + 23 * 3600}


def test_paging_tokens_are_parsed_without_precision_loss(spark):
    def parse_token_parts(column):
        return array(
            parse_paging_token(column),
            token_order(column),
            token_to_ledger_sequence(parse_paging_token(column)),
        )

    expected = {
        "202127010695217153-10": [202127010695217153, 10, 47_061_362],
        "202127010695217151": [202127010695217151, None, 47_061_361],
    }
    assert evaluate(spark, parse_token_parts, expected) == expected


def test_is_json_object_accepts_only_a_single_complete_object(spark):
    valid_values = ["{}", ' {"k": [1, {"k": 2}]}\n', '{"k":1,"k":2}']
    invalid_values = [
        '{"k":"v"',
        '{"k":"v"} x',
        '{"k":"v"}]',
        '{"k":"v"},{}',
        '{"k":"v"},{"_end_of_text":true}]} junk',
        '{"k":"v"},{"_end_of_text":0}]} junk',
        "{'k':'v'}",
        '{"k":NaN}',
        '{"k":"line\nbreak"}',
        '[{"k":"v"}]',
        "null",
        "",
        None,
    ]
    expected = dict.fromkeys(valid_values, True) | dict.fromkeys(invalid_values, False)
    assert evaluate(spark, is_json_object, expected) == expected


def test_json_field_matching_is_case_sensitive_and_top_level_only(spark):
    expected = {
        '{"a":{"Key":"in"},"Key":"top"}': "top",
        '{"key":"v"}': None,
        '{"Key":"v",': None,
    }
    actual = evaluate(
        spark, lambda column: parse_json_object(column, "Key string")["Key"], expected
    )
    assert actual == expected


def test_fee_sum_preserves_precision(spark):
    fees_df = create_df(spark, "fee bigint", [(2**63 - 1,), (2**63 - 1,), (1,)])
    total = fees_df.agg(base_units_to_tokens(F.sum(to_decimal("fee")), 8)).first()[0]
    assert total == Decimal("184467440737.09551615")


def test_ranges_are_aligned_to_first_height(spark):
    expected = {2: 2, 721: 2, 722: 722}
    assert evaluate(spark, STELLAR.range_start, expected, "bigint") == expected
    assert STELLAR.whole_ranges(721, 722) == (2, 1441)
    with pytest.raises(ValueError, match="above"):
        STELLAR.whole_ranges(9, 8)


def test_range_is_due_when_chain_head_is_one_full_range_ahead(spark):
    expected = {7198: -1, 7199: 3599, 10798: 3599, 10799: 7199}
    assert evaluate(spark, HEDERA.last_due, expected, "bigint") == expected
