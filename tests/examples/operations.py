"""Example inputs and expected outputs for ingestion jobs: ranges, quality checks and pagination."""

from tests.examples import Example, january
from tests.samples import (
    SECONDS_PER_DAY,
    make_actions_response,
    make_actions_url,
    block,
    make_effects_response,
    make_effects_url,
    hbar,
    ledger,
    make_consensus_timestamp,
    make_response,
    make_trade,
    make_xlm_transaction,
    xrp,
)

HEIGHT_TABLES = {
    "hbar_blocks": [
        block(3600),
        block(3600),
        block(3601, previous_hash=None),
        block(17998),
    ],
    "xlm_ledgers": [
        ledger(721),
        ledger(722),
        ledger(723, prev_hash="other"),
        ledger(2881),
    ],
}
PAGE_TABLES = {
    "api_responses": [
        make_actions_response(make_actions_url("a"), [], make_actions_url("a", 0)),
        make_response(make_actions_url("a", 0), "actions", '{"actions":[{"index":1},'),
        make_actions_response(make_actions_url("b"), [4], attempt=2),
        make_actions_response(make_actions_url("b"), [5], status=500),
        make_effects_response(
            make_effects_url(2),
            [{"paging_token": "1-1", "weight": 2}],
            make_effects_url(2),
        ),
        make_response(make_effects_url(2, 9), "effects", {}),
    ]
}

EXAMPLES = [
    Example(
        "pending_ranges",
        HEIGHT_TABLES,
        "*",
        [
            ("hedera", 0, 3599, 1, 17998),
            ("hedera", 7200, 10799, 1, 17998),
            ("stellar", 1442, 2161, 1, 2881),
        ],
    ),
    Example(
        "chain_heads",
        HEIGHT_TABLES,
        "network head last_due_height",
        [("hedera", 17998, 10799), ("stellar", 2881, 2161)],
    ),
    Example(
        "range_extents",
        HEIGHT_TABLES,
        "network range_start max_height missing_heights holds_head",
        [
            ("hedera", 3600, 3601, 3598, False),
            ("hedera", 14400, 17998, 3599, True),
            ("stellar", 2, 721, 719, False),
            ("stellar", 722, 723, 718, False),
            ("stellar", 2162, 2881, 719, True),
        ],
    ),
    Example(
        "check_chain_continuity",
        HEIGHT_TABLES,
        "*",
        [
            ("hedera", 3601, 3600, "hash_mismatch", 0),
            ("hedera", 17998, 3601, "gap", 14396),
            ("stellar", 723, 722, "hash_mismatch", 0),
            ("stellar", 2881, 723, "gap", 2157),
        ],
    ),
    Example(
        "check_raw_keys",
        {
            "xrp_transactions": [
                xrp(1, "A"),
                xrp(1, "A", load=2),
                *2 * [xrp(1, "A", hash=None)],
            ],
            "hbar_blocks": 3 * [block(1)],
            "xlm_trades": [
                make_trade(2, 0, fetched_for=2),
                make_trade(2, 0, fetched_for=722),
            ],
        },
        "table_name row_count null_keys distinct_keys repeated_keys conflicting_keys",
        [
            ("hbar_blocks", 3, 0, 1, 1, 0),
            *(
                (name, 0, 0, 0, 0, 0)
                for name in ("hbar_transactions", "xlm_ledgers", "xlm_operations")
            ),
            ("xlm_trades", 2, 0, 1, 1, 1),
            ("xlm_transactions", 0, 0, 0, 0, 0),
            ("xrp_transactions", 4, 2, 1, 1, 1),
        ],
    ),
    Example(
        "check_raw_invariants",
        {
            "hbar_blocks": [block(0), block(-1), block(-1)],
            "hbar_transactions": [
                hbar(
                    make_consensus_timestamp(1),
                    transaction_hash="h",
                    valid_start_timestamp="0.000",
                ),
                hbar(
                    make_consensus_timestamp(2),
                    transaction_hash="h",
                    transaction_id="a-b",
                    valid_duration_seconds=0,
                ),
            ],
        },
        "column_name test violations",
        [
            ("number", "not_negative", 2),
            ("transaction_id", "two_dashes", 1),
            ("valid_duration_seconds", "positive", 1),
            ("valid_start_timestamp", "not_null", 1),
            ("valid_start_timestamp", "positive", 1),
        ],
        among="NOT passed",
    ),
    Example(
        "check_daily_tables",
        {
            "xrp_transactions": [
                xrp(1, "A", "EscrowCreate"),
                *2 * [xrp(1, "A", "EscrowFinish")],
                xrp(3, "A"),
            ]
        },
        "column_name test violations rows_checked",
        [("active_contracts", "accepted_range", 1, 3)],
        among="NOT passed",
    ),
    Example(
        "reconcile_daily",
        {
            "xlm_ledgers": 2 * [ledger(2, (50, None, 1, 1))],
            "xlm_transactions": [
                *(make_xlm_transaction(2, n) for n in range(49)),
                *2 * [make_xlm_transaction(SECONDS_PER_DAY, successful=False)],
            ],
        },
        "date metric difference relative_difference within_tolerance",
        [
            (january(1), "successful", -1, -0.02, True),
            (january(1), "total", -1, -0.02, True),
            (january(1), "unsuccessful", 0, None, True),
            (january(2), "successful", 0, None, True),
            (january(2), "total", 1, None, False),
            (january(2), "unsuccessful", 1, None, False),
        ],
    ),
    Example(
        "rest_paged_scan",
        PAGE_TABLES,
        "url page_no record_count stop_reason",
        [
            (make_actions_url("a"), 1, 0, None),
            (make_actions_url("a", 0), 2, None, "no_answer"),
            (make_actions_url("b"), 1, 1, "no_link"),
            (make_effects_url(2), 1, 1, "repeated_link"),
        ],
    ),
    Example(
        "parse_records",
        PAGE_TABLES,
        "url attempt position rejected record_id",
        [
            (make_actions_url("a", 0), 1, 0, True, None),
            (make_actions_url("b"), 2, 1, False, "4"),
            (make_effects_url(2, 9), 1, 0, True, None),
            (make_effects_url(2), 1, 1, False, "1-1"),
        ],
    ),
    Example(
        "union_batches",
        PAGE_TABLES,
        "url position type weight",
        [(make_effects_url(2), 1, None, 2)],
    ),
]
