"""Build the five raw Stellar tables: typed, deduplicated landed rows, partitioned by range.

A ledger's header determines whether its transactions and operations are ingested. The legacy rule
requires both counts in a pair to be nonzero, so it skips ledgers whose transactions all succeeded
or all failed. The corrected rule skips only empty ledgers. Both treat a null count as nonzero.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    from_json,
    lag,
    lit,
)

from ledgermill.chains import STELLAR
from ledgermill.functions.amounts import parse_stellar_amount
from ledgermill.functions.columns import integer_divide
from ledgermill.functions.times import parse_iso_timestamp
from ledgermill.functions.tokens import (
    LEDGER_STRIDE,
    token_to_ledger_sequence,
    parse_paging_token,
    token_order,
)
from ledgermill.operators.keys import skew_safe_join, deduplicate_by_key
from ledgermill.plans.storage.bounds import (
    Span,
    collect_extents,
    in_spans,
    merge_extents,
    to_text_spans,
)
from ledgermill.sinks.ranges import RANGE
from ledgermill.sources.endpoints import url_for
from ledgermill.sources.responses import PagedScan

LEDGER_ORDER = ("sequence",)
TOKEN_ORDER = ("token",)
EFFECT_ORDER = ("ledger", "position")
TRADE_ORDER = ("token", "token_order")

DECLARED_COUNTS = (
    "successful_transaction_count",
    "failed_transaction_count",
    "operation_count",
    "tx_set_operation_count",
)

# Number of cursor segments scanned in parallel for each range's trades.
SEGMENTS_PER_RANGE = 10

_EFFECT_SCHEMA = """
    id string, paging_token string, account string, type string, type_i int, created_at string,
    amount string, starting_balance string, asset_type string, asset_code string,
    asset_issuer string, `limit` string, weight bigint, home_domain string, name string,
    value string, sold_amount string, bought_amount string
"""


def _cast_time_and_amounts(
    df: DataFrame, time_col: str, *amount_cols: str
) -> DataFrame:
    return df.withColumns(
        {time_col: parse_iso_timestamp(time_col)}
        | {c: parse_stellar_amount(c) for c in amount_cols}
    )


def _with_token(df: DataFrame) -> DataFrame:
    return df.withColumn("token", parse_paging_token("paging_token"))


def _with_range(df: DataFrame, ledger_col: str = "ledger") -> DataFrame:
    return df.withColumn(RANGE, STELLAR.range_start(ledger_col))


def build_ledger_table(landed: DataFrame) -> DataFrame:
    """Return one typed row per landed ledger."""
    ledgers = _with_range(
        _with_token(deduplicate_by_key(landed, ["sequence"])), "sequence"
    )
    return _cast_time_and_amounts(ledgers, "closed_at", "total_coins", "fee_pool")


def has_transactions(corrected: bool) -> Column:
    """Return a predicate for ledgers whose transactions should be ingested."""
    return _is_nonempty_ledger(
        "successful_transaction_count", "failed_transaction_count", corrected
    )


def has_operations(corrected: bool) -> Column:
    """Return a predicate for ledgers whose operations should be ingested."""
    return _is_nonempty_ledger("operation_count", "tx_set_operation_count", corrected)


def _is_nonempty_ledger(
    first_count_col: str, second_count_col: str, corrected: bool
) -> Column:
    first_nonzero = ~col(first_count_col).eqNullSafe(0)
    second_nonzero = ~col(second_count_col).eqNullSafe(0)
    return (
        first_nonzero | second_nonzero if corrected else first_nonzero & second_nonzero
    )


def _filter_to_ledgers(
    df: DataFrame, ledgers: DataFrame, spans: list[Span]
) -> DataFrame:
    """Filter to the rows of ``ledgers`` and deduplicate. ``spans`` must cover all the ledgers."""
    ledger_keys = ledgers.select(col("sequence").alias("ledger"))
    matched = skew_safe_join(
        df.filter(in_spans("ledger", spans)), ledger_keys, ["ledger"], "left_semi"
    )
    return _with_range(
        deduplicate_by_key(matched.select(*df.columns), ["token", "paging_token"])
    )


def _resolve_ledger_spans(ledgers: DataFrame, spans: list[Span] | None) -> list[Span]:
    return (
        merge_extents(collect_extents(ledgers, "sequence", "sequence"), STELLAR)
        if spans is None
        else spans
    )


def transaction_table(
    landed: DataFrame,
    ledgers: DataFrame,
    corrected: bool,
    spans: list[Span] | None = None,
) -> DataFrame:
    """Return the transactions of qualifying ledgers, including failed transactions.

    Pass sequence ``spans`` that cover the ledgers to avoid recomputing them.
    """
    ledgers = ledgers.filter(has_transactions(corrected))
    transactions = _filter_to_ledgers(
        _with_token(landed), ledgers, _resolve_ledger_spans(ledgers, spans)
    )
    return _cast_time_and_amounts(transactions, "created_at")


def build_operation_table(
    landed: DataFrame,
    ledgers: DataFrame,
    corrected: bool,
    spans: list[Span] | None = None,
) -> DataFrame:
    """Return the operations of qualifying ledgers, with the columns of all operation types."""
    ledgers = ledgers.filter(has_operations(corrected))
    spans = _resolve_ledger_spans(ledgers, spans)
    # An operation's ledger is derived, so only string bounds on paging_token can be pushed down.
    token_spans = (
        (first * LEDGER_STRIDE, (last + 1) * LEDGER_STRIDE - 1) for first, last in spans
    )
    candidates = _with_token(
        landed.filter(in_spans("paging_token", to_text_spans(token_spans)))
    )
    operations = _filter_to_ledgers(
        candidates.withColumn("ledger", token_to_ledger_sequence("token")),
        ledgers,
        spans,
    )
    return _cast_time_and_amounts(
        operations,
        "created_at",
        "amount",
        "source_amount",
        "price",
        "starting_balance",
        "trust_limit",
    )


def short_ledgers(
    ledgers: DataFrame, transactions: DataFrame, operations: DataFrame, corrected: bool
) -> DataFrame:
    """Return ledgers that declare more ``transactions`` or ``operations`` than were found.

    Rows excluded by the ingestion rule do not count as missing. A null count could be any number,
    so a ledger is also returned when a null makes the check inconclusive.
    """
    ledger_counts = ledgers.select("sequence", RANGE, *DECLARED_COUNTS)
    for name, df in {"transactions": transactions, "operations": operations}.items():
        actual_counts = df.groupBy(col("ledger").alias("sequence")).agg(
            count("*").alias(name)
        )
        ledger_counts = ledger_counts.join(actual_counts, "sequence", "left").fillna(
            0, name
        )
    declared_tx_count = col("successful_transaction_count") + col(
        "failed_transaction_count"
    )
    is_incomplete = has_transactions(corrected) & (
        col("transactions") < declared_tx_count
    )
    is_incomplete |= has_operations(corrected) & (
        col("operations") < col("tx_set_operation_count")
    )
    return ledger_counts.filter(coalesce(is_incomplete, lit(True)))


def scan_effects(responses: DataFrame, ledgers: DataFrame) -> PagedScan:
    """Scan the effects of each ledger with an applied operation. Other ledgers have no effects."""
    ledgers_with_effects = ledgers.filter(has_operations(corrected=False))
    return scan_effects_for_rows(
        responses, ledgers_with_effects.select(col("sequence").alias("ledger"))
    )


def scan_effects_for_rows(responses: DataFrame, df: DataFrame) -> PagedScan:
    """Scan the paginated effects of each row's ``ledger``."""
    start_urls = df.select("ledger", url_for("effects", "ledger").alias("url"))
    return PagedScan(start_urls, responses, ["effects"])


def build_effect_table(scan: PagedScan) -> DataFrame:
    """Return effects from complete scans. ``record`` retains the fields of every effect type."""
    effects = scan.records().withColumn("effect", from_json("record", _EFFECT_SCHEMA))
    effects = _with_range(effects.select("ledger", "position", "effect.*", "record"))
    return _cast_time_and_amounts(
        effects,
        "created_at",
        "amount",
        "starting_balance",
        "limit",
        "sold_amount",
        "bought_amount",
    )


def incomplete_effect_scans(scan: PagedScan) -> DataFrame:
    """Return ledgers whose effects are excluded, each with the page that has no response."""
    return _with_range(scan.broken().select("ledger", "page_no", "url"))


def _with_stride(ledgers: DataFrame) -> DataFrame:
    range_window = Window.partitionBy(RANGE).orderBy("sequence")
    previous_token = lag("token").over(range_window)
    return ledgers.select(
        "sequence",
        RANGE,
        lag("sequence").over(range_window).alias("previous_sequence"),
        "token",
        previous_token.alias("previous_token"),
        (col("token") - previous_token).alias("stride"),
    )


def stride_violations(ledgers: DataFrame) -> DataFrame:
    """Return ledgers whose token is not one stride above the previous token in their range."""
    return _with_stride(ledgers).filter(col("stride") != LEDGER_STRIDE)


def compute_token_bounds(ledgers: DataFrame) -> DataFrame:
    """Compute the interval ``(token_after, token_through]`` covered by each range's ledgers.

    The upper bound assumes the standard stride, so it is only valid where ``sound`` is true.
    """
    return (
        _with_stride(ledgers)
        .groupBy(RANGE)
        .agg(
            (F.min("token") - 1).alias("token_after"),
            (F.max("token") + (LEDGER_STRIDE - 1)).alias("token_through"),
            (count_if(col("stride") != LEDGER_STRIDE) == 0).alias("sound"),
        )
    )


def build_cursor_segments(
    bounds: DataFrame, num_segments: int = SEGMENTS_PER_RANGE
) -> DataFrame:
    """Split each range's token bounds into contiguous, non-overlapping segments."""
    width = col("token_through") - col("token_after")

    def compute_boundary(index: Column) -> Column:
        # Divide before multiplying to avoid 64-bit overflow.
        offset = integer_divide(width, num_segments) * index + integer_divide(
            width % num_segments * index, num_segments
        )
        return col("token_after") + offset

    segment = col("segment")
    return bounds.withColumn("segment", explode(lit(list(range(num_segments))))).select(
        RANGE,
        segment,
        compute_boundary(segment).alias("token_after"),
        compute_boundary(segment + 1).alias("token_through"),
    )


def trim_to_bounds(trades: DataFrame, bounds: DataFrame) -> DataFrame:
    """Join trades to token bounds on the range they were fetched for, keeping rows in bounds."""
    in_bounds = (col("token") > col("token_after")) & (
        col("token") <= col("token_through")
    )
    return skew_safe_join(trades, bounds, [RANGE]).filter(in_bounds)


def cast_trades(landed: DataFrame) -> DataFrame:
    """Cast landed trades, add numeric keys and assign each to the range it was fetched for."""
    trades = _with_token(landed).withColumns(
        {
            "token_order": token_order("paging_token"),
            "ledger": token_to_ledger_sequence("token"),
            RANGE: col("fetched_for"),
        }
    )
    return _cast_time_and_amounts(
        trades, "ledger_close_time", "base_amount", "counter_amount"
    )


def deduplicate_trades(trades: DataFrame) -> DataFrame:
    """Drop duplicate trades returned by overlapping segments of the same range's scan."""
    return deduplicate_by_key(trades, ["token", "paging_token", RANGE])


def build_trade_table(landed: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Return deduplicated, in-bounds trades for ranges with no stride violations."""
    trades = cast_trades(landed)
    trimmed = trim_to_bounds(
        deduplicate_trades(trades), compute_token_bounds(ledgers).filter("sound")
    )
    return trimmed.select(*trades.columns)
