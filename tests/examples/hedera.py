"""Example inputs and expected results for the Hedera jobs."""

from base64 import b64encode
from decimal import Decimal

from tests.examples import Example, january
from tests.samples import (
    SECONDS_PER_DAY,
    make_actions_response,
    make_actions_url,
    block,
    hbar,
    message,
    make_consensus_timestamp,
    make_response,
    write,
)

T1, T2, T3, T4 = (make_consensus_timestamp(second) for second in range(1, 5))
JUST_BEFORE_T2 = make_consensus_timestamp(1, 999_999_999)
JUST_AFTER_T2 = make_consensus_timestamp(2, 1)
CALL = "CONTRACTCALL"
CREATE = "CONTRACTCREATEINSTANCE"
SUBMIT = "CONSENSUSSUBMITMESSAGE"
DUPLICATE_TRANSACTION = "DUPLICATE_TRANSACTION"

BLOCK_BOUNDARY_TABLES = {
    "hbar_blocks": 2
    * [block(3600, T2, T3, count=3), block(3601, T4, T4, count=0, gas_used=7)],
    "hbar_transactions": [
        *(hbar(ts) for ts in (JUST_BEFORE_T2, T2, T2, make_consensus_timestamp(3, 1))),
        hbar(T3, result="FAILED"),
    ],
    "hbar_results": 2
    * [{"timestamp": T4, "gas_used": 7}, {"timestamp": T3, "gas_used": 2}],
}
MESSAGE_TABLES = {
    "hbar_transactions": [
        *(hbar(ts, SUBMIT) for ts in (T1, T1, T2)),
        hbar(T3, SUBMIT, result="NO"),
    ],
    "api_responses": [
        message(T1, body='{"message":', attempt=1),
        message(T1, "second", attempt=2),
        message(T1, "third", attempt=3),
        message(T2, status=404),
        message(T3, "unasked"),
    ],
}
VERSION_TABLES = {
    "hbar_transactions": [
        *(
            hbar(ts, "TOKENMINT", "K")
            for ts in (make_consensus_timestamp(0), JUST_BEFORE_T2, T2)
        ),
        hbar(JUST_AFTER_T2, "TOKENFREESCHEDULEUPDATE", "K"),
        *(hbar(ts, "CONTRACTUPDATEINSTANCE", "C") for ts in (T3, T4)),
    ],
    "hbar_tokens": [
        {"token_id": "K", "modified_timestamp": ts, "memo": memo}
        for ts, memo in [(T1, "old"), (T2, None), (T2, None)]
    ],
    "hbar_contracts": [
        {"contract_id": "C", "timestamp_from": T1, "timestamp_to": T2, "memo": "ended"},
        {"contract_id": "C", "timestamp_from": T4},
    ],
}
STORAGE_TABLES = {
    "hbar_transactions": [
        hbar(T1, CALL, "C"),
        hbar(T2, CALL, "C"),
        hbar(T3, CALL, "C"),
    ],
    "hbar_results": 2
    * [
        {
            "timestamp": T2,
            "contract_id": "C",
            "state_changes": [
                write("C", "s", "a"),
                write("C", "t", None),
                write("C", "s", "b"),
            ],
            "logs": [{"index": 5, "topics": []}, None, {"topics": ["x", "y"]}],
            "created_contract_ids": ["C", None, "N"],
        },
        {
            "timestamp": T3,
            "state_changes": [write("C", "s", "0")],
            "created_contract_ids": ["N"],
        },
    ],
}


def call(
    depth: int | None, gas_used: int | None, result_type: str | None = "OUTPUT"
) -> dict:
    return {"call_depth": depth, "gas_used": gas_used, "result_data_type": result_type}


def slots(
    ts: str, page_suffix: str, next_suffix: str | None, *slot_values: tuple
) -> dict:
    url = f"/api/v1/contracts/C/state/?timestamp={ts}"
    state = [{"slot": slot, "value": value} for slot, value in slot_values]
    next_url = None if next_suffix is None else url + next_suffix
    return make_response(
        url + page_suffix, "state", {"state": state, "links": {"next": next_url}}
    )


def transfer_leg(account: str | None, amount: int | None, **fields: str) -> dict:
    return {"account": account, "amount": amount} | fields


def memo(text: bytes) -> str:
    return b64encode(text).decode()


def token_snapshot_response(ts: str, body: dict, **attempt: int) -> dict:
    return make_response(f"/api/v1/tokens/K/?timestamp={ts}", "token", body, **attempt)


CALL_TRACE = [
    call(0, 100),
    call(2, 30, "ERROR"),
    call(None, 9),
    call(3, 40),
    call(1, None),
    call(1, 5, None),
]
ED25519_KEY = {"_type": "ED25519", "key": "a"}

EXAMPLES = [
    Example(
        "hedera_transactions",
        BLOCK_BOUNDARY_TABLES,
        "consensus_timestamp range_start position",
        [(T2, 3600, 1), (T3, 3600, 2)],
    ),
    Example(
        "assign_blocks",
        BLOCK_BOUNDARY_TABLES,
        "consensus_timestamp block_number index_in_block",
        [
            (JUST_BEFORE_T2, None, None),
            (T2, 3600, 0),
            (T3, 3600, 1),
            (make_consensus_timestamp(3, 1), None, None),
        ],
    ),
    Example(
        "reconcile_block_counts", BLOCK_BOUNDARY_TABLES, "*", [(3600, 3, 2, None, 2)]
    ),
    Example(
        "hedera_messages",
        MESSAGE_TABLES,
        "consensus_timestamp message",
        [(T1, "second")],
    ),
    Example(
        "hedera_tokens",
        VERSION_TABLES,
        "consensus_timestamp memo",
        [(JUST_BEFORE_T2, "old"), (T2, None)],
    ),
    Example(
        "hedera_contracts",
        VERSION_TABLES,
        "consensus_timestamp memo",
        [(T3, "ended"), (T4, None)],
    ),
    Example(
        "hedera_contract_states",
        STORAGE_TABLES,
        "consensus_timestamp slot value written_timestamp",
        [(T2, "s", "b", T2), (T3, "s", "0", T3)],
    ),
    Example(
        "hedera_contract_results",
        STORAGE_TABLES,
        "consensus_timestamp contract_id",
        [(T2, "C")],
    ),
    Example(
        "hedera_state_changes",
        STORAGE_TABLES,
        "valid_from position value_written previous_value valid_to",
        [(T2, 1, "a", None, T2), (T2, 3, "b", "a", T3), (T3, 1, "0", "b", None)],
    ),
    Example(
        "hedera_contract_logs",
        STORAGE_TABLES,
        "position log_index first_topic",
        [(1, 5, None), (2, None, None), (3, None, "x")],
    ),
    Example(
        "hedera_created_contracts",
        STORAGE_TABLES,
        "consensus_timestamp position created_contract_id by_factory",
        [(T2, 1, "C", False), (T2, 3, "N", True), (T3, 1, "N", False)],
    ),
    Example(
        "missing_details",
        STORAGE_TABLES,
        "target consensus_timestamp reason",
        [
            ("contract_results", T1, "no_result"),
            ("contract_results", T3, "other_contract"),
            *(("state_proofs", ts, "not_requested") for ts in (T1, T2, T3)),
        ],
    ),
    Example(
        "successful_keys",
        {
            "hbar_transactions": [
                *2 * [hbar(T1, CALL, None, transaction_id="a")],
                hbar(T2, "CONTRACTDELETEINSTANCE", "C", transaction_id="a"),
                hbar(T3, SUBMIT, result="FAILED"),
            ]
        },
        "*",
        [
            ("contract_actions", T1, "a"),
            ("contract_states", T2, "C"),
            ("contracts", T2, "C"),
            ("state_proofs", T1, "a"),
            ("state_proofs", T2, "a"),
        ],
    ),
    Example(
        "hedera_contract_actions",
        {
            "hbar_transactions": [
                hbar(ts, CALL, transaction_id=transaction_id)
                for ts, transaction_id in [(T1, "a"), (T2, "a"), (T3, "b")]
            ],
            "api_responses": [
                make_actions_response(
                    make_actions_url("a"), [7, 3], make_actions_url("a", 3)
                ),
                make_actions_response(
                    make_actions_url("a", 3), [5], make_actions_url("a")
                ),
                make_actions_response(make_actions_url("a", 9), [10]),
                make_actions_response(
                    make_actions_url("b"), [0], make_actions_url("b", 0)
                ),
            ],
        },
        "transaction_id position action_index",
        [("a", 1, 7), ("a", 2, 3), ("a", 3, 5)],
    ),
    Example(
        "hedera_call_trees",
        {
            "hbar_transactions": 2 * [hbar(T1, CALL, transaction_id="a")],
            "api_responses": [
                make_response(make_actions_url("a"), "actions", {"actions": CALL_TRACE})
            ],
        },
        "position parent_position descendants own_gas reverted",
        [
            (1, None, 4, 65, False),
            (2, 1, 1, -10, True),
            (3, None, 0, 9, False),
            (4, 2, 0, 40, True),
            (5, 1, 0, None, False),
            (6, 1, 0, 5, False),
        ],
    ),
    Example(
        "hedera_state_proofs",
        {
            "hbar_transactions": [
                hbar(ts, "UNKNOWN", transaction_id="a") for ts in (T1, T1, T2)
            ],
            "api_responses": [
                make_response(
                    "/api/v1/transactions/a/stateproof",
                    "stateproof",
                    {"signature_files": {"0.0.3": "x", "0.0.10": "y"}},
                )
            ],
        },
        "consensus_timestamp version signature_files.node",
        [(T1, None, ["0.0.10", "0.0.3"]), (T2, None, ["0.0.10", "0.0.3"])],
    ),
    Example(
        "hedera_contract_states_fetched",
        {
            "hbar_transactions": [hbar(ts, CALL, "C") for ts in (T1, T1, T2)],
            "hbar_state_responses": [
                slots(T1, "", "&slot=a", ("a", None), (None, "1")),
                slots(T1, "&slot=a", "", ("a", "later"), ("b", "0")),
                slots(T2, "", "&slot=a", ("a", "incomplete")),
            ],
        },
        "consensus_timestamp slot value",
        [(T1, "a", None), (T1, "b", "0")],
    ),
    Example(
        "hedera_result_details",
        {
            "provider_responses": [
                make_response(
                    f"/api/v1/contracts/C/results/{T1}", "result", {"v": 9}, status=500
                ),
                make_response(
                    f"/api/v1/contracts/C/results/{T1}",
                    "result",
                    {
                        "chain_id": "0x0",
                        "gas_price": "0x" + "fF" * 15,
                        "max_fee_per_gas": "0x",
                    }
                    | {
                        "max_priority_fee_per_gas": "0x" + "0" * 31,
                        "r": "0x",
                        "contract_id": "D",
                    },
                    attempt=2,
                ),
                make_response(
                    f"/api/v1/contracts/C/results/{T2}", "result", '{"v":1,"v":2}'
                ),
            ]
        },
        "entity_id contract_id chain_id gas_price max_fee_per_gas max_priority_fee_per_gas r v",
        [("C", *[None] * 6, 2), ("C", "D", 0, 16**30 - 1, None, None, "0x", None)],
    ),
    Example(
        "hedera_token_controls",
        {
            "provider_responses": [
                token_snapshot_response(
                    T1,
                    {"wipe_key": ED25519_KEY, "custom_fees": {"fractional_fees": []}},
                ),
                token_snapshot_response(T2, {"kyc_key": ED25519_KEY}, status=503),
                token_snapshot_response(
                    T3, {"wipe_key": ED25519_KEY, "admin_key": None}
                ),
                token_snapshot_response(
                    make_consensus_timestamp(SECONDS_PER_DAY),
                    {
                        "admin_key": ED25519_KEY,
                        "custom_fees": {
                            "fractional_fees": [{"amount": {"numerator": 2}}]
                        },
                    },
                ),
            ]
        },
        "consensus_timestamp fractional_fees.numerator changed_keys",
        [
            (T1, [], None),
            (T3, None, []),
            (make_consensus_timestamp(SECONDS_PER_DAY), [2], ["admin_key", "wipe_key"]),
        ],
    ),
    Example(
        "hedera_token_history",
        {
            "hbar_tokens": [
                {
                    "token_id": "K",
                    "modified_timestamp": make_consensus_timestamp(second),
                    "total_supply": supply,
                }
                for second, supply in [
                    (1, 5),
                    (2, 5),
                    (2, 5),
                    (3, 3),
                    (4, None),
                    (5, None),
                    (6, 5),
                ]
            ]
        },
        "valid_from valid_to versions supply_change",
        [
            (T1, T3, 2, None),
            (T3, T4, 1, -2),
            (T4, make_consensus_timestamp(6), 2, None),
            (make_consensus_timestamp(6), None, 1, None),
        ],
    ),
    Example(
        "hedera_transfers",
        {
            "hbar_transactions": 2
            * [
                hbar(
                    T1,
                    transfers=2 * [transfer_leg("A", 1)],
                    token_transfers=[],
                    staking_reward_transfers=[None],
                )
            ]
        },
        "kind position account",
        [("hbar", 1, "A"), ("hbar", 2, "A"), ("staking_reward", 1, None)],
    ),
    Example(
        "hedera_account_flows",
        {
            "hbar_transactions": [
                *2
                * [
                    hbar(
                        T1,
                        transfers=[
                            transfer_leg("A", 5),
                            transfer_leg("A", -2),
                            transfer_leg("A", None),
                            transfer_leg(None, 1),
                        ],
                    )
                ],
                hbar(
                    T2,
                    token_transfers=[
                        transfer_leg("A", 1, token_id="K"),
                        transfer_leg("A", 1),
                    ],
                ),
                hbar(
                    make_consensus_timestamp(SECONDS_PER_DAY),
                    transfers=[transfer_leg("A", -4)],
                    staking_reward_transfers=[transfer_leg("A", 9)],
                ),
            ]
        },
        "asset date legs inflow outflow running_net",
        [
            ("HBAR", january(1), 2, 5, 2, 3),
            ("HBAR", january(2), 1, 0, 4, -1),
            ("K", january(1), 1, 1, 0, 1),
        ],
    ),
    Example(
        "hedera_duplicate_submissions",
        {
            "hbar_transactions": [
                hbar(make_consensus_timestamp(0), transaction_id="a", scheduled=True),
                hbar(T1, transaction_id="a", nonce=1),
                hbar(T2, transaction_id="a", result="FAILED"),
                hbar(JUST_AFTER_T2, transaction_id="a"),
                *2
                * [
                    hbar(T3, transaction_id="a", result=DUPLICATE_TRANSACTION),
                    hbar(make_consensus_timestamp(9)),
                ],
                hbar(
                    T4,
                    transaction_id="b",
                    result=DUPLICATE_TRANSACTION,
                    charged_tx_fee=None,
                ),
            ]
        },
        "*",
        [("a", 1, 5, T3, T2, "FAILED", "0.0.3"), ("b", 1, 0, T4, None, None, None)],
    ),
    Example(
        "hedera_acceptance_test_share",
        {
            "hbar_transactions": [
                *2 * [hbar(T1, memo_base64=memo(b"\xffacceptance test"))],
                hbar(T2, memo_base64=memo(b"Acceptance test")),
                hbar(T3, memo_base64=memo(b"acceptance test!").rstrip("=")),
                hbar(T4),
            ]
        },
        "transactions test_transactions test_share test_fees",
        [(4, 1, 0.25, 5)],
    ),
    Example(
        "hedera_network_usage",
        {
            "hbar_transactions": [
                *2
                * [
                    hbar(T1, CREATE, "C"),
                    hbar(
                        make_consensus_timestamp(SECONDS_PER_DAY - 1, 999_999_999),
                        CALL,
                        "C",
                    ),
                ],
                hbar(T2, CALL, "D", result="FAILED", transaction_id="0.0.7@1.2"),
                hbar(make_consensus_timestamp(2 * SECONDS_PER_DAY), CALL, "C"),
                hbar(
                    make_consensus_timestamp(2 * SECONDS_PER_DAY + 1),
                    "ETHEREUMTRANSACTION",
                    "D",
                    charged_tx_fee=None,
                ),
                hbar(
                    make_consensus_timestamp(2 * SECONDS_PER_DAY + 2),
                    CALL,
                    None,
                    transaction_id="0.0.8-1-2",
                ),
            ]
        },
        "date active_addresses new_addresses unsuccessful_transactions transaction_fees "
        "active_contracts total_contract_calls new_contracts_called returning_contracts_called "
        "unique_contract_callers",
        [
            (january(1), 1, 1, 1, Decimal("15e-8"), 1, 1, 1, 0, 1),
            (january(2), 0, 0, 0, 0, 1, 0, 0, 0, 0),
            (january(3), 2, 1, 0, Decimal("10e-8"), 1, 2, 1, 1, 1),
        ],
    ),
    Example(
        "hedera_node_concentration",
        {
            "hbar_transactions": [
                hbar(ts, node=node)
                for ts, node in [
                    (T1, "3"),
                    (T1, "3"),
                    (T2, "10"),
                    (T3, "4"),
                    (T4, None),
                ]
            ]
        },
        "*",
        [(january(1), 3, 3, "10", 1 / 3, 2)],
    ),
    Example(
        "hedera_contract_usage",
        {
            "hbar_transactions": [
                hbar(T1, CALL, "A", result="FAILED"),
                hbar(T2, CALL, "B"),
                hbar(T3, CALL, "C"),
                hbar(T4, CALL, "C", result=DUPLICATE_TRANSACTION),
            ],
            "hbar_results": [
                {"timestamp": ts, "contract_id": contract_id, "gas_used": 7}
                for ts, contract_id in [(T1, "A"), (T1, "A"), (T2, "B"), (T3, "other")]
            ],
        },
        "contract_id calls failed_calls gas_used calls_without_result gas_rank",
        [("A", 1, 1, 7, 0, 1), ("B", 1, 0, 7, 0, 1), ("C", 1, 0, 0, 1, 3)],
    ),
    Example(
        "normalize_consensus_time",
        {
            "hbar_transactions": [
                hbar(ts, valid_start_timestamp=valid_start, valid_duration_seconds=1)
                for ts, valid_start in [
                    (T1, "12.5"),
                    (T2, T1),
                    (JUST_AFTER_T2, T1),
                    (T3, "12."),
                ]
            ]
        },
        "consensus_timestamp valid_start_text expired",
        [
            (T1, "12.500000000", True),
            (T2, T1, False),
            (JUST_AFTER_T2, T1, True),
            (T3, None, None),
        ],
    ),
]
