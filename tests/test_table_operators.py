"""Tests for reshaping, deduplication, daily time series and data quality operators."""

from datetime import date
from decimal import Decimal

from ledgermill.operators import quality
from ledgermill.operators.daily import date_spine, densify_daily
from ledgermill.operators.keys import skew_safe_join, deduplicate_by_key
from ledgermill.operators.nested import (
    flatten_structs,
    unflatten_structs,
    union_by_name,
    unnest_records,
)
from tests.support import create_df, to_sorted_tuples


def make_january_date(day):
    return date(2024, 1, day)


def test_flatten_structs_uses_dotted_names_and_round_trips(spark):
    schema = "id int, a struct<b: struct<c: int>, `d e`: array<int>>"
    df = create_df(
        spark, schema, [(1, {"b": {"c": 2}, "d e": [3]}), (2, None), (3, {"d e": []})]
    )
    flat_df = flatten_structs(df)
    assert flat_df.columns == ["id", "a.b.c", "a.d e"]
    assert to_sorted_tuples(flat_df) == [(1, 2, [3]), (2, None, None), (3, None, [])]
    assert to_sorted_tuples(unflatten_structs(flat_df, df.schema)) == to_sorted_tuples(
        df
    )


def test_unnest_keeps_null_elements_and_drops_empty_arrays(spark):
    data = [(1, [{"x": 7}, None, {"x": 7}]), (2, []), (3, None)]
    df = create_df(spark, "id int, legs array<struct<x: int>>", data)
    assert to_sorted_tuples(unnest_records(df, "legs", ["id"])) == [
        (1, 1, 7),
        (1, 2, None),
        (1, 3, 7),
    ]
    assert unnest_records(df, "absent", ["id"]).isEmpty()


def test_union_aligns_columns_by_name(spark):
    batches = [
        create_df(spark, "a int, b int", [(1, 2)]),
        create_df(spark, "c int, a int", [(3, 4)]),
    ]
    assert to_sorted_tuples(union_by_name(batches), "a", "b", "c") == [
        (1, 2, None),
        (4, None, 3),
    ]


def test_deduplication_and_semi_join_select_rows_by_key(spark):
    df = create_df(spark, "key int, rank int", [(1, 2), (1, 1), (1, 1), (2, 5), (3, 0)])
    assert to_sorted_tuples(deduplicate_by_key(df, ["key"], prefer="rank")) == [
        (1, 1),
        (2, 5),
        (3, 0),
    ]
    keys_df = create_df(spark, "key int", [(0,), (2,), (2,)])
    assert to_sorted_tuples(skew_safe_join(df, keys_df, ["key"], "left_semi")) == [
        (2, 5)
    ]


def test_date_spine_never_generates_descending_range(spark):
    dates_df = create_df(
        spark, "date date", [(make_january_date(2),), (make_january_date(4),)]
    )
    assert to_sorted_tuples(date_spine(dates_df)) == [
        (make_january_date(2),),
        (make_january_date(3),),
        (make_january_date(4),),
    ]
    assert date_spine(dates_df, start=make_january_date(5)).isEmpty()
    assert (
        date_spine(
            dates_df.limit(0), make_january_date(1), make_january_date(2)
        ).count()
        == 2
    )


def test_densify_fills_gaps_and_extends_to_date_bounds(spark):
    first_df = create_df(spark, "date date, a int", [(make_january_date(2), 1)])
    second_df = create_df(
        spark,
        "date date, b int",
        [(make_january_date(2), 2), (make_january_date(4), 3)],
    )
    assert to_sorted_tuples(
        densify_daily(
            first_df, second_df, start=make_january_date(3), end=make_january_date(5)
        )
    ) == [
        (make_january_date(2), 1, 2),
        (make_january_date(3), None, None),
        (make_january_date(4), None, 3),
        (make_january_date(5), None, None),
    ]


def test_column_tests_count_violations_independently(spark):
    data = [
        (1, "x"),
        (1, "y"),
        (1, None),
        (0, "x"),
        (-1, "x"),
        (None, "x"),
        (None, "x"),
    ]
    tests = [
        quality.UniqueTest("n"),
        quality.not_null("n"),
        quality.accepted_values("label", ["x"]),
        quality.accepted_range("n", minimum=0, inclusive=False),
        quality.RowTest("n", "small", lambda n: n < 9),
    ]
    test_results_df = quality.run_tests(
        create_df(spark, "n int, label string", data), "t", tests
    )
    assert to_sorted_tuples(
        test_results_df, "test", "violations", "rows_checked", "passed"
    ) == [
        ("accepted_range", 2, 7, False),
        ("accepted_values", 1, 7, False),
        ("not_null", 2, 7, False),
        ("small", 0, 7, True),
        ("unique", 1, 7, False),
    ]


def test_key_profile_distinguishes_exact_duplicates_from_conflicts(spark):
    data = [
        (1, "x", None),
        (1, "x", None),
        (2, "x", None),
        (2, None, "x"),
        (None, "", ""),
    ]
    profile_df = quality.profile_key(
        create_df(spark, "id int, a string, b string", data), "id"
    )
    assert profile_df.first().asDict() == {
        "row_count": 5,
        "null_keys": 1,
        "distinct_keys": 2,
        "repeated_keys": 2,
        "conflicting_keys": 1,
    }


def test_reconciliation_tolerance_is_inclusive(spark):
    schema = "date date, n bigint"
    actual_df = create_df(
        spark,
        schema,
        [
            (make_january_date(1), 98),
            (make_january_date(2), 97),
            (make_january_date(3), 1),
        ],
    )
    reference_df = create_df(
        spark, schema, [(make_january_date(1), 100), (make_january_date(2), 100)]
    )
    comparison_df = quality.reconcile(actual_df, reference_df, Decimal("0.02"))
    assert to_sorted_tuples(
        comparison_df, "difference", "relative_difference", "within_tolerance"
    ) == [
        (-3, -0.03, False),
        (-2, -0.02, True),
        (1, None, False),
    ]
