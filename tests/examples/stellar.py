"""Example inputs and expected outputs for the Stellar jobs."""

from decimal import Decimal

from tests.examples import Example, january
from tests.samples import (
    SECONDS_PER_DAY,
    LEDGER_ID_STRIDE,
    make_effects_response,
    make_effects_url,
    make_iso_timestamp,
    ledger,
    operation,
    make_response,
    make_stellar_page,
    make_trade,
    make_xlm_transaction,
)

MAX_AMOUNT = "922337203685.4775807"

# Ledger 2 has only successful transactions, 3 only failed ones, 721 has null counts,
# and 722 has not been ingested yet.
LEDGER_TABLES = {
    "xlm_ledgers": 2
    * [ledger(2, (1, 0, 1, 1)), ledger(3, (0, 2, 0, 3)), ledger(721, (None,) * 4)],
    "xlm_transactions": [
        make_xlm_transaction(sequence) for sequence in (2, 2, 3, 721, 722)
    ],
    "xlm_operations": [
        operation(2, LEDGER_ID_STRIDE - 1),
        *map(operation, (3, 3, 721, 722)),
    ],
}
TRADE_TABLES = {
    "xlm_ledgers": [ledger(sequence) for sequence in (2, 2, 3, 722, 724)],
    "xlm_trades": [
        *2
        * [
            make_trade(2, 10, fetched_for=2, offset=0),
            make_trade(2, 2, fetched_for=2, offset=0),
        ],
        make_trade(3, 0, fetched_for=2, offset=LEDGER_ID_STRIDE - 1),
        make_trade(4, 1, fetched_for=2, offset=0),
        make_trade(722, 3, fetched_for=722),
        make_trade(722, 4, fetched_for=2),
    ],
}


def create_account_operation(
    offset: int, funder: str, account: str, applied: bool = True
) -> dict:
    fields = {"funder": funder, "account": account, "transaction_successful": applied}
    return operation(2, offset, "create_account", **fields)


def change_trust_operation(
    sequence: int, trustor: str, limit: str | None, day: int = 0
) -> dict:
    fields = {
        "asset_code": "USD",
        "asset_issuer": "GI",
        "created_at": make_iso_timestamp(day * SECONDS_PER_DAY),
    }
    return operation(
        sequence, 1, "change_trust", trustor=trustor, trust_limit=limit, **fields
    )


def single_page_response(url: str, kind: str, *records: dict) -> dict:
    return make_response(url, kind, make_stellar_page(list(records), None))


EXAMPLES = [
    Example(
        "stellar_transactions",
        LEDGER_TABLES,
        "ledger range_start position",
        [(721, 2, 1)],
    ),
    Example(
        "stellar_transactions_corrected",
        LEDGER_TABLES,
        "ledger position",
        [(2, 1), (3, 2), (721, 3)],
    ),
    Example("stellar_operations", LEDGER_TABLES, "ledger position", [(2, 1), (721, 2)]),
    Example(
        "stellar_operations_corrected",
        LEDGER_TABLES,
        "ledger position",
        [(2, 1), (3, 2), (721, 3)],
    ),
    Example("reconcile_ledger_counts", LEDGER_TABLES, "*", [(3, 2, 1, 3, 1)]),
    Example(
        "reconcile_skipped_ledgers", LEDGER_TABLES, "*", [(january(1), 3, 3, 4, 3)]
    ),
    Example(
        "stream_stellar_ranges",
        LEDGER_TABLES
        | {"xlm_ledgers": [*LEDGER_TABLES["xlm_ledgers"], ledger(722), ledger(1441)]},
        "sequence stored_transactions stored_operations",
        [(2, 0, 1), (3, 0, 0), (721, 1, 1)],
    ),
    Example(
        "write_ranges_parquet",
        LEDGER_TABLES,
        "range_start rows_before rows_after replaced",
        [(2, 4, 3, True), (722, 1, 1, False)],
    ),
    Example(
        "write_ranges_csv",
        {
            "xlm_transactions": [
                make_xlm_transaction(2, memo=""),
                make_xlm_transaction(721),
                *2 * [make_xlm_transaction(722, memo=' "a",\\\n')],
            ]
        },
        "ledger range_start memo",
        [(2, 2, ""), (721, 2, None), (722, 722, ' "a",\\\n')],
    ),
    Example(
        "stellar_effects",
        LEDGER_TABLES
        | {
            "api_responses": [
                make_effects_response(
                    make_effects_url(2), [{"id": "broken"}], make_effects_url(2, 1)
                ),
                make_effects_response(make_effects_url(3), [{"id": "unasked"}]),
                make_effects_response(
                    make_effects_url(721),
                    [{"id": "b", "amount": MAX_AMOUNT}],
                    make_effects_url(721, 1),
                ),
                make_effects_response(
                    make_effects_url(721, 1), [], make_effects_url(721, 2)
                ),
                make_effects_response(
                    make_effects_url(721, 2), [{"id": "a"}], make_effects_url(721, 2)
                ),
            ]
        },
        "ledger position id amount",
        [(721, 1, "b", Decimal(MAX_AMOUNT)), (721, 2, "a", None)],
    ),
    Example(
        "stellar_trades",
        TRADE_TABLES,
        "position ledger token_order",
        [(1, 2, 2), (2, 2, 10), (3, 3, 0)],
    ),
    Example(
        "stream_stellar_trades",
        TRADE_TABLES,
        "ledger token_order",
        [(2, 2), (2, 10), (3, 0), (4, 1), (722, 3)],
    ),
    Example(
        "token_stride_violations",
        TRADE_TABLES,
        "sequence previous_sequence stride",
        [(724, 722, 2 * LEDGER_ID_STRIDE)],
    ),
    Example(
        "token_segments",
        TRADE_TABLES | {"xlm_ledgers": [ledger(2), ledger(3)]},
        "segment token_after trade_count",
        [
            (
                n,
                2 * LEDGER_ID_STRIDE - 1 + n * LEDGER_ID_STRIDE // 5,
                {0: 2, 9: 1}.get(n, 0),
            )
            for n in range(10)
        ],
    ),
    Example(
        "stellar_trade_aggregations",
        {
            "xlm_trades": [
                make_trade(2, 1, fetched_for=2, price={"n": 1, "d": 0}),
                make_trade(2, 2, fetched_for=2, price={"n": 9, "d": 1}),
                make_trade(2, 10, fetched_for=2, price={"n": 99, "d": 1}),
                make_trade(2, 10, fetched_for=722, price={"n": 1, "d": 2}),
                make_trade(3600, 0, fetched_for=2, base_amount="0.0000000", price=None),
            ]
        },
        "trades counter_asset average_price open_price high_price low_price close_price",
        [
            (1, "USD:", None, None, None, None, None),
            (3, "USD:", 2.5, 9.0, 9.0, 0.5, 0.5),
        ],
    ),
    Example(
        "stellar_network_usage",
        {
            "xlm_transactions": [
                *2 * [make_xlm_transaction(2)],
                make_xlm_transaction(
                    SECONDS_PER_DAY - 1,
                    fee_account="GB",
                    successful=False,
                    fee_charged=None,
                ),
                make_xlm_transaction(2 * SECONDS_PER_DAY, source_account="GB"),
            ]
        },
        "date active_addresses new_addresses unsuccessful_transactions transaction_fees",
        [
            (january(1), 2, 2, 1, Decimal("1e-5")),
            (january(2), 0, 0, 0, 0),
            (january(3), 1, 0, 0, Decimal("1e-5")),
        ],
    ),
    Example(
        "stellar_payment_volume",
        {
            "xlm_operations": [
                *2
                * [
                    operation(
                        2, asset_type="native", amount=MAX_AMOUNT, from_account="GA"
                    )
                ],
                operation(
                    3,
                    1,
                    "path_payment_strict_send",
                    asset_type="native",
                    amount=MAX_AMOUNT,
                ),
                operation(
                    4,
                    asset_type="native",
                    amount=MAX_AMOUNT,
                    transaction_successful=False,
                ),
                operation(5, asset_code="usd"),
            ]
        },
        "asset payments path_payments volume senders",
        [("native", 2, 1, 2 * Decimal(MAX_AMOUNT), 1), ("usd:", 1, 0, 0, 0)],
    ),
    Example(
        "stellar_funding_roots",
        {
            "xlm_operations": [
                create_account_operation(1, "X", "A", applied=False),
                create_account_operation(2, "C", "A"),
                *2
                * [
                    create_account_operation(3, "A", "B"),
                    create_account_operation(4, "B", "C"),
                ],
                create_account_operation(5, "X", "B"),
            ]
        },
        "*",
        [("A", "C", "C", 1, 3), ("B", "A", "C", 2, 3), ("C", "B", "C", 3, 3)],
    ),
    Example(
        "stellar_asset_trustlines",
        {
            "xlm_operations": [
                *2 * [change_trust_operation(9, "A", "1.0000000")],
                change_trust_operation(30, "A", "2.0000000"),
                change_trust_operation(31, "A", None),
                change_trust_operation(32, "B", "0.0000000"),
                change_trust_operation(3, "A", "0.0000000", day=2),
            ]
        },
        "date changes opened closed trustlines",
        [(january(1), 3, 1, 0, 1), (january(3), 1, 0, 1, 0)],
    ),
    Example(
        "stellar_operation_details",
        {
            "provider_responses": [
                single_page_response(
                    "/b",
                    "operations",
                    {"paging_token": "1", "bump_to": 0},
                    {"type": "no token"},
                ),
                single_page_response(
                    "/a",
                    "operations",
                    {
                        "paging_token": "1",
                        "transaction_hash": "h",
                        "bump_to": str(2**63 - 1),
                    },
                    {
                        "paging_token": "2",
                        "claimants": [{"destination": "B"}, {}],
                        "set_flags": [],
                    },
                ),
                make_response(
                    "/c",
                    "operations",
                    f'{{"_embedded":{{"records":[{{"paging_token":3,"amount":{MAX_AMOUNT}}}]}}}}',
                ),
                single_page_response(
                    "/t",
                    "transactions",
                    *(
                        {"paging_token": token, "id": "h", "result_xdr": token}
                        for token in "98"
                    ),
                ),
                single_page_response(
                    "/x",
                    "trades",
                    *(
                        {"paging_token": f"1-{order}", "base_offer_id": offer_id}
                        for order, offer_id in [
                            (0, "10"),
                            (0, "77"),
                            (1, 9),
                            (2, "9"),
                            (3, None),
                        ]
                    ),
                ),
            ]
        },
        "paging_token bump_to amount claimant_accounts set_flags result_xdr base_offer_ids",
        [
            ("1", 2**63 - 1, None, None, None, "9", [9, 10]),
            ("2", None, None, ["B", None], [], None, []),
            ("3", None, Decimal(MAX_AMOUNT), None, None, None, []),
        ],
    ),
]
