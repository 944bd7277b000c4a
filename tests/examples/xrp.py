"""Example inputs and expected outputs for the XRP jobs and the repeat-hack risk statistics."""

from decimal import Decimal

from tests.examples import Example, january
from tests.samples import (
    SECONDS_PER_DAY,
    hbar,
    make_consensus_timestamp,
    make_xlm_transaction,
    xrp,
)

D1, D2, D3, D4 = map(january, range(1, 5))
DROP = Decimal("1e-6")

# Load 2 adds a late-arriving row for day 1 and three new days of data.
LOAD_TABLES = {
    "xrp_transactions": [
        *2 * [xrp(1, "A", "EscrowCreate")],
        xrp(1, None, "EscrowFinish"),
        xrp(1, "X", close_time_human="2024-Feb-30 00:00:00 UTC"),
        xrp(1, "B", "EscrowCreate", load=2),
        xrp(2, "B", "EscrowCreate", load=2, hash=None),
        xrp(2, "B", "EscrowCancel", load=2),
        xrp(3, "A", "EscrowCreate", load=2),
        xrp(3, "A", "EscrowFinish", load=2),
        xrp(4, "", "UNLModify", won=False, load=2, fee=None),
    ]
}
# In the four-project cohort, one project was hacked once and one twice. The other has no hacks.
HACK_TABLES = {
    "hack_history": [
        {
            "project_id": project_id,
            "category": category,
            "chain": "x",
            "times_hacked": times_hacked,
        }
        for project_id, (category, times_hacked) in enumerate(
            [(None, 1), ("unknown", 2), (None, None), (None, 0), ("quiet", 0)]
        )
    ]
}

EXAMPLES = [
    Example(
        "xrp_transactions_parsed",
        {
            "xrp_transactions": [
                xrp(1, "A"),
                xrp(
                    1,
                    "B",
                    meta_data='{"TransactionResult":"tesSUCCESS"},{"_end_of_text":true}]} x',
                ),
                xrp(1, "C", meta_data='{"inner":{"TransactionResult":"tesSUCCESS"}}'),
                xrp(1, "D", close_time_human="2024-JAN-01 00:00:00 UTC"),
            ]
        },
        "date account transaction_result",
        [(D1, "A", "tesSUCCESS"), (D1, "B", None), (D1, "C", None)],
    ),
    Example(
        "xrp_total_transactions",
        LOAD_TABLES,
        "*",
        [(D1, 4, 40 * DROP), (D2, 1, 20 * DROP), (D3, 2, 20 * DROP), (D4, 1, None)],
    ),
    Example(
        "xrp_successful_transactions", LOAD_TABLES, "*", [(D1, 4), (D2, 1), (D3, 2)]
    ),
    Example("xrp_active_addresses", LOAD_TABLES, "*", [(D1, 2), (D2, 1), (D3, 1)]),
    Example(
        "xrp_first_seen", LOAD_TABLES, "account date", [("", D4), ("A", D1), ("B", D1)]
    ),
    Example("xrp_new_addresses", LOAD_TABLES, "*", [(D1, 2), (D4, 1)]),
    Example("xrp_new_contracts", LOAD_TABLES, "*", [(D1, 3), (D2, 0), (D3, 1)]),
    Example(
        "xrp_active_contracts", LOAD_TABLES, "*", [(D1, 2, 2), (D2, -1, 1), (D3, 0, 1)]
    ),
    Example(
        "xrp_consensus",
        LOAD_TABLES,
        "date total_stake",
        [(day, None) for day in (D1, D2, D3, D4)],
    ),
    Example(
        "stream_first_seen",
        LOAD_TABLES,
        "*",
        [("", D4, D4, 1), ("A", D1, D3, 4), ("B", D1, D2, 2)],
    ),
    Example(
        "stream_network_usage",
        LOAD_TABLES,
        "date new_addresses returning_addresses active_contracts",
        [(D1, 2, 0, 2), (D2, 0, 1, 1), (D3, 0, 1, 1), (D4, 0, 0, 1)],
    ),
    Example(
        "incremental_transactions_parsed",
        LOAD_TABLES,
        "date account",
        [(D1, None), *2 * [(D1, "A")], *2 * [(D2, "B")], *2 * [(D3, "A")], (D4, "")],
    ),
    Example(
        "incremental_daily",
        LOAD_TABLES,
        "*",
        [
            (D1, 1, 3, 3, 2, 1, 30 * DROP),
            (D2, 2, 1, 1, 0, 1, 20 * DROP),
            (D3, 2, 2, 2, 1, 1, 20 * DROP),
            (D4, 2, 1, 0, 0, 0, 0),
        ],
    ),
    Example(
        "incremental_daily_corrected",
        LOAD_TABLES,
        "date load_no total_transactions active_addresses",
        [(D1, 2, 4, 2), (D2, 2, 1, 1), (D3, 2, 2, 1), (D4, 2, 1, 0)],
    ),
    Example(
        "incremental_first_seen",
        LOAD_TABLES,
        "*",
        [("", D4, 2), ("A", D1, 1), ("B", D2, 2)],
    ),
    Example(
        "incremental_first_seen_corrected",
        LOAD_TABLES,
        "*",
        [("A", D1, 1, 1), ("B", D1, 2, 2)],
    ),
    Example("incremental_active_contracts", LOAD_TABLES, "*", [(D1, 1), (D2, 0)]),
    Example(
        "incremental_active_contracts_corrected",
        LOAD_TABLES,
        "*",
        [(D1, 3, 1, 2), (D2, 0, 1, 1), (D3, 1, 1, 1), (D4, 0, 0, 1)],
    ),
    Example(
        "incremental_network_usage",
        LOAD_TABLES,
        "date total_transactions new_addresses active_contracts",
        [(D1, 3, 1, 1), (D2, 1, 1, 0), (D3, 2, 0, 0), (D4, 1, 1, 0)],
    ),
    Example(
        "reconcile_incremental_loss",
        LOAD_TABLES,
        "date kept_count lost_count lost_fees within_tolerance",
        [
            (D1, 3, 1, 10 * DROP, False),
            (D2, 1, 0, 0, True),
            (D3, 2, 0, 0, True),
            (D4, 1, 0, 0, True),
        ],
    ),
    Example(
        "xrp_address_retention",
        {
            "xrp_transactions": [
                xrp(1, "A"),
                xrp(7, ""),
                xrp(8, "", won=False),
                xrp(8, "A", None),
            ]
        },
        "*",
        [(D1, 0, 2, 2, 1.0), (D1, 1, 1, 2, 0.5)],
    ),
    Example(
        "network_usage_rollup",
        {
            "xrp_transactions": [*2 * [xrp(7, "A")], xrp(8, "A", hash=None)],
            "hbar_transactions": 2
            * [
                hbar(
                    make_consensus_timestamp(7 * SECONDS_PER_DAY), transaction_id="A@1"
                )
            ],
            "xlm_transactions": 2 * [make_xlm_transaction(2, fee_account="A")],
        },
        "network grain period_start total_transactions active_addresses new_addresses",
        [
            ("Hedera", "day", january(8), 1, 1, 1),
            ("Hedera", "month", D1, 1, 1, 1),
            ("Hedera", "week", january(8), 1, 1, 1),
            *(("Stellar", grain, D1, 1, 1, 1) for grain in ("day", "month", "week")),
            ("XRP", "day", january(7), 2, 1, 1),
            ("XRP", "day", january(8), 0, 1, 0),
            ("XRP", "month", D1, 2, 1, 1),
            ("XRP", "week", D1, 2, 1, 1),
            ("XRP", "week", january(8), 0, 1, 0),
        ],
    ),
    Example(
        "risk_state_counts",
        HACK_TABLES,
        "*",
        [("quiet", "x", 1, 1, 0, 0, 0, 0), ("unknown", "x", 4, 2, 1, 1, 2, 3)],
    ),
    Example(
        "risk_relative",
        HACK_TABLES,
        "category p_again p_first relative_risk transition_ratio repeat_more_likely",
        [("quiet", None, 0.0, None, None, None), ("unknown", 0.5, 0.5, 1.0, 2.0, True)],
    ),
    Example(
        "risk_fisher_exact",
        HACK_TABLES,
        "category log10_p_value significant odds_ratio odds_ratio_haldane",
        [("quiet", 0.0, False, None, 1 / 3), ("unknown", 0.0, False, 0.0, 0.2)],
    ),
    Example(
        "risk_contingency",
        {"hack_history": HACK_TABLES["hack_history"][:4]},
        "hacked_before hacked_again observed corrected",
        [
            (False, False, 2, 2.5),
            (False, True, 0, 0.5),
            (True, False, 1, 1.5),
            (True, True, 1, 1.5),
        ],
    ),
    Example(
        "risk_transitions",
        {"hack_history": HACK_TABLES["hack_history"][:4]},
        "from_state to_state probability",
        [
            *[
                ("multiple", "multiple", 1),
                ("multiple", "never", 0),
                ("multiple", "once", 0),
            ],
            *[
                ("never", "multiple", 0),
                ("never", "never", 0.75),
                ("never", "once", 0.25),
            ],
            *[("once", "multiple", 0.5), ("once", "never", 0), ("once", "once", 0.5)],
        ],
    ),
    Example(
        "risk_state_after",
        {"hack_history": HACK_TABLES["hack_history"][:2]},
        "steps p_never p_once",
        [
            (0, 1, 0),
            (1, 0.5, 0.5),
            (10, 2**-10, 10 * 2**-10),
            (100, 2**-100, 100 * 2**-100),
            (1000, 0, 0),
        ],
    ),
]
