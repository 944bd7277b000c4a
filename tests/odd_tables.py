"""A small set of raw input tables in which nearly every row is an edge case.

The malformed timestamps, memos and JSON bodies are synthetic and intentionally corrupted.
"""

from base64 import b64encode

from tests.samples import (
    SECONDS_PER_DAY,
    LEDGER_ID_STRIDE,
    Row,
    make_actions_response,
    make_actions_url,
    block,
    make_effects_response,
    make_effects_url,
    hbar,
    make_iso_timestamp,
    ledger,
    message,
    make_consensus_timestamp,
    operation,
    make_response,
    make_trade,
    write,
    make_xlm_transaction,
    xrp,
)

MAX_INT64 = 2**63 - 1
MAX_AMOUNT = "922337203685.4775807"
EDGE_CASE_STRINGS = [
    None,
    "",
    "null",
    r"\N",
    r"\\N",
    ' say "hi", \\',
    "two\r\nlines\n",
    "été 🪙",
]


def build_edge_case_tables() -> dict[str, list[Row]]:
    """Return rows keyed by table name, adding duplicate rows to tables that allow them."""
    base_tables = {
        "xrp_transactions": _build_xrp_transactions(),
        "hbar_blocks": _build_blocks(),
        "hbar_transactions": _build_hbar_transactions(),
        "hbar_tokens": _build_tokens(),
        "hbar_contracts": _build_contracts(),
        "hbar_results": _build_contract_results(),
        "xlm_ledgers": _build_ledgers(),
        "xlm_transactions": _build_xlm_transactions(),
        "xlm_operations": _build_operations(),
        "xlm_trades": _build_trades(),
    }
    tables_with_duplicates = {
        name: rows + rows[::2] for name, rows in base_tables.items()
    }
    return tables_with_duplicates | {
        "api_responses": _responses(),
        "hack_history": _build_projects(),
    }


def _build_xrp_transactions() -> list[Row]:
    success_json_prefix = '{"TransactionResult":"tesSUCCESS"'
    return [
        xrp(1, "lost", load=1, close_time_human=None),
        xrp(1, "A", "EscrowCreate", load=2),
        xrp(1, None, load=2, fee=None),
        xrp(2, "", "UNLModify", load=2, hash=None, fee=None),
        xrp(2, "late", load=3),
        xrp(3, "A", "EscrowCreate", load=3, fee=MAX_INT64),
        xrp(3, "B", "EscrowFinish", load=3, fee=MAX_INT64),
        xrp(3, "B", "EscrowCancel", load=3),
        xrp(1, "B", load=5),
        xrp(4, "A", "EscrowCreate", load=5, hash=None),
        xrp(4, "B", "EscrowCancel", load=5),
        xrp(5, "C", "EscrowCreate", load=5),
        xrp(5, "C", "EscrowFinish", load=5),
        xrp(9, "", None, load=32),
        xrp(9, "D", "escrowcreate ", load=32, meta_data=success_json_prefix),
        xrp(10, "E", load=33, meta_data=success_json_prefix + "} trailing"),
        xrp(10, "", load=33, meta_data='{"Inner":' + success_json_prefix + "}}"),
        xrp(
            10,
            "F",
            load=33,
            meta_data=None,
            close_time_human="2024-Feb-29 00:00:00 UTC",
        ),
        xrp(10, "G", load=33, close_time_human="2024-Feb-30 00:00:00.0 UTC"),
    ]


def _build_blocks() -> list[Row]:
    return [
        block(-3601),
        block(0, make_consensus_timestamp(0, 1), make_consensus_timestamp(0, 9)),
        block(
            1,
            make_consensus_timestamp(0, 10),
            make_consensus_timestamp(9),
            count=12,
            gas_used=7,
        ),
        block(
            3599,
            make_consensus_timestamp(100),
            make_consensus_timestamp(40 * SECONDS_PER_DAY),
            previous_hash=None,
        ),
        block(
            3600,
            make_consensus_timestamp(40 * SECONDS_PER_DAY, 1),
            make_consensus_timestamp(40 * SECONDS_PER_DAY, 1),
            previous_hash="wrong",
        ),
        block(
            7200,
            make_consensus_timestamp(41 * SECONDS_PER_DAY),
            make_consensus_timestamp(41 * SECONDS_PER_DAY + 1),
            hash=None,
        ),
        block(
            7201,
            make_consensus_timestamp(42 * SECONDS_PER_DAY),
            make_consensus_timestamp(42 * SECONDS_PER_DAY),
            count=0,
            gas_used=0,
        ),
        block(
            10800,
            make_consensus_timestamp(43 * SECONDS_PER_DAY),
            make_consensus_timestamp(43 * SECONDS_PER_DAY + 1),
        ),
        block(
            17998,
            make_consensus_timestamp(44 * SECONDS_PER_DAY),
            "9000000000.000000000",
        ),
    ]


def _build_hbar_transactions() -> list[Row]:
    acceptance_test_memo = b64encode(b"\xff acceptance test \xfe").decode()
    transfers = [
        {"account": "0.0.7", "amount": -MAX_INT64 - 1},
        {"account": "0.0.8", "amount": MAX_INT64},
        {"account": "0.0.8", "amount": MAX_INT64},
        {"account": None, "amount": 1},
        None,
    ]
    token_transfers = [
        {"token_id": "T", "account": "0.0.7", "amount": 0},
        {"account": "0.0.7"},
    ]
    duplicate = {"transaction_id": "0.0.9@1.5", "result": "DUPLICATE_TRANSACTION"}
    return [
        hbar(
            make_consensus_timestamp(0, 0),
            "CONSENSUSSUBMITMESSAGE",
            valid_start_timestamp="0",
        ),
        hbar(
            make_consensus_timestamp(0, 1),
            "CONSENSUSSUBMITMESSAGE",
            memo_base64=acceptance_test_memo,
            transfers=transfers,
        ),
        hbar(
            make_consensus_timestamp(0, 2),
            "CONSENSUSSUBMITMESSAGE",
            memo_base64=acceptance_test_memo + "\n",
            transfers=[],
        ),
        hbar(
            make_consensus_timestamp(0, 9),
            "CONSENSUSSUBMITMESSAGE",
            memo_base64="====",
            charged_tx_fee=None,
        ),
        hbar(
            make_consensus_timestamp(0, 10),
            "TOKENMINT",
            "T",
            token_transfers=token_transfers,
            node=None,
        ),
        hbar(
            make_consensus_timestamp(1),
            "TOKENBURN",
            "T",
            valid_start_timestamp="12.5",
            valid_duration_seconds=0,
        ),
        hbar(
            make_consensus_timestamp(1, 1),
            "TOKENUNPAUSE",
            valid_start_timestamp="9999999999.5",
        ),
        hbar(
            make_consensus_timestamp(1, 2),
            "TOKENFREESCHEDULEUPDATE",
            "T",
            valid_start_timestamp="1e9",
        ),
        hbar(
            make_consensus_timestamp(2),
            "CONTRACTCREATEINSTANCE",
            "C",
            transaction_id="loop",
        ),
        hbar(
            make_consensus_timestamp(3),
            "CONTRACTCALL",
            "C",
            transaction_id="shared",
            node="0.0.4",
        ),
        hbar(
            make_consensus_timestamp(4),
            "ETHEREUMTRANSACTION",
            "C",
            transaction_id="broken",
            node="0.0.10",
        ),
        hbar(
            make_consensus_timestamp(5),
            "CONTRACTCALL",
            "D",
            result="CONTRACT_REVERT_EXECUTED",
        ),
        hbar(make_consensus_timestamp(6), transaction_id="0.0.9@1.5", nonce=1),
        hbar(
            make_consensus_timestamp(7),
            transaction_id="0.0.9@1.5",
            result="BUSY",
            node=None,
        ),
        hbar(make_consensus_timestamp(8), **duplicate),
        hbar(
            make_consensus_timestamp(9),
            **duplicate | {"transaction_id": "0.0.9-2-5", "charged_tx_fee": None},
        ),
        hbar(
            make_consensus_timestamp(9, 1),
            "SOMETHINGNEW",
            staking_reward_transfers=[{"account": "0.0.7"}],
        ),
        hbar(
            make_consensus_timestamp(SECONDS_PER_DAY - 1),
            "TOKENWIPE",
            "T",
            transfers=transfers[:2],
        ),
        hbar(
            make_consensus_timestamp(20 * SECONDS_PER_DAY),
            "CONTRACTDELETEINSTANCE",
            "D",
            valid_duration_seconds=MAX_INT64,
        ),
        hbar(
            make_consensus_timestamp(40 * SECONDS_PER_DAY, 1),
            "CONTRACTCALL",
            "C",
            transaction_id="shared",
        ),
        hbar(
            make_consensus_timestamp(43 * SECONDS_PER_DAY),
            "CONTRACTDELETEINSTANCE",
            "C",
        ),
        hbar(make_consensus_timestamp(45 * SECONDS_PER_DAY), "CONTRACTCALL"),
    ]


def _build_tokens() -> list[Row]:
    versions = [
        (make_consensus_timestamp(1), "first", 5),
        (make_consensus_timestamp(1, 1), "first", 5),
        (make_consensus_timestamp(500), None, None),
        (make_consensus_timestamp(1000), None, None),
        (make_consensus_timestamp(SECONDS_PER_DAY), "first", 5),
        (make_consensus_timestamp(2 * SECONDS_PER_DAY), "first", 3),
    ]
    return [
        {
            "token_id": "T",
            "modified_timestamp": timestamp,
            "memo": memo,
            "total_supply": supply,
        }
        for timestamp, memo, supply in versions
    ] + [{"token_id": "blank", "modified_timestamp": make_consensus_timestamp(0)}]


def _build_contracts() -> list[Row]:
    return [
        {
            "contract_id": "C",
            "timestamp_from": make_consensus_timestamp(2),
            "timestamp_to": make_consensus_timestamp(3),
            "memo": "m",
        },
        {
            "contract_id": "D",
            "timestamp_from": make_consensus_timestamp(20 * SECONDS_PER_DAY, 1),
        },
    ]


def _build_contract_results() -> list[Row]:
    logs = [
        {"index": 0, "topics": []},
        None,
        {"contract_id": "D", "topics": [None, "0x1"]},
    ]
    changes = [
        write("C", "a", "1"),
        write("C", "b", None),
        None,
        write("C", "a", "0x0"),
    ]
    return [
        {
            "timestamp": make_consensus_timestamp(2),
            "contract_id": "C",
            "created_contract_ids": ["C", None, "D"],
        },
        {
            "timestamp": make_consensus_timestamp(3),
            "contract_id": "C",
            "state_changes": changes,
            "gas_used": 7,
        },
        {
            "timestamp": make_consensus_timestamp(4),
            "logs": logs,
            "created_contract_ids": ["E"],
            "state_changes": [],
        },
        {
            "timestamp": make_consensus_timestamp(5),
            "contract_id": "D",
            "gas_used": 7,
            "created_contract_ids": [],
        },
        {
            "timestamp": make_consensus_timestamp(SECONDS_PER_DAY),
            "state_changes": [write("C", "b", "2"), write("D", "a", "3")],
        },
        {
            "timestamp": make_consensus_timestamp(40 * SECONDS_PER_DAY, 2),
            "state_changes": [write("C", "a", "0x0")],
        },
    ]


def _build_ledgers() -> list[Row]:
    return [
        ledger(1),
        ledger(2, total_coins=MAX_AMOUNT),
        ledger(3, (2, 0, 2, 2), prev_hash=None),
        ledger(4, (0, 1, 0, 1)),
        ledger(5, (None, None, None, None)),
        ledger(6, (0, 0, 0, 0)),
        ledger(722),
        ledger(724),
        ledger(2161, closed_at=make_iso_timestamp(3 * SECONDS_PER_DAY - 1)),
        ledger(2162, prev_hash="wrong"),
        ledger(2163, paging_token=str(2163 * LEDGER_ID_STRIDE + 7)),
        ledger(47_061_362),
    ]


def _build_xlm_transactions() -> list[Row]:
    bounds = {
        "timebounds": {"max_time": str(2**64 - 1)},
        "ledgerbounds": {"max_ledger": 9},
    }
    return [
        *(
            make_xlm_transaction(2, 10**i, memo=text, signatures=[text])
            for i, text in enumerate(EDGE_CASE_STRINGS)
        ),
        make_xlm_transaction(
            2,
            LEDGER_ID_STRIDE - 1,
            preconditions=bounds,
            signatures=[],
            fee_charged=MAX_INT64,
        ),
        make_xlm_transaction(
            3, fee_account="GB", inner_transaction={"hash": ""}, fee_charged=None
        ),
        make_xlm_transaction(
            4, successful=False, created_at=make_iso_timestamp(SECONDS_PER_DAY - 1)
        ),
        make_xlm_transaction(
            5, created_at=make_iso_timestamp(4 * SECONDS_PER_DAY), fee_account="GB"
        ),
        make_xlm_transaction(1),
        make_xlm_transaction(6),
        make_xlm_transaction(723, fee_charged=None),
        make_xlm_transaction(2162),
    ]


def _build_operations() -> list[Row]:
    def make_create_account_op(
        offset: int, account: str, funder: str | None, **fields: object
    ) -> Row:
        return operation(
            5, offset, "create_account", account=account, funder=funder, **fields
        )

    usd = {"asset_type": "credit_alphanum4", "asset_code": "USD", "amount": MAX_AMOUNT}
    return [
        operation(2, 1, from_account="GA", to_account="GA", **usd),
        operation(2, 2, "path_payment_strict_send", from_account="GB", **usd),
        operation(3, 1, asset_type="native", asset_code="ignored"),
        operation(3, 2),
        operation(4, transaction_successful=False, **usd),
        make_create_account_op(1, "G1", "G3"),
        make_create_account_op(2, "G2", "G1"),
        make_create_account_op(3, "G3", "G2"),
        make_create_account_op(4, "G1", "G9"),
        make_create_account_op(5, "G5", "G5"),
        make_create_account_op(6, "G6", None),
        make_create_account_op(7, "G7", "G3", transaction_successful=False),
        operation(47_061_362, price="0.0000001"),
    ]


def _build_trades() -> list[Row]:
    return [
        make_trade(2, 10, fetched_for=2, offset=0),
        make_trade(2, 2, fetched_for=2, offset=0),
        make_trade(2, 0, fetched_for=2, offset=0, price={"n": 1, "d": 0}),
        make_trade(6, 0, fetched_for=2, offset=LEDGER_ID_STRIDE - 1, price=None),
        make_trade(
            7,
            0,
            fetched_for=2,
            offset=0,
            counter_asset_code="usd",
            base_amount="0.0000000",
        ),
        make_trade(722, 0, fetched_for=2, counter_amount=MAX_AMOUNT),
        make_trade(722, 0, fetched_for=722),
        make_trade(2162, 0, fetched_for=1442, counter_asset_code=None, price=None),
    ]


def _responses() -> list[Row]:
    loop_url, shared_url, broken_url = (
        make_actions_url(name) for name in ("loop", "shared", "broken")
    )
    proof = {
        "version": 5,
        "signature_files": {"0.0.4": "b", "0.0.10": "a"},
        "record_file": {},
    }
    credit_effect = {
        "paging_token": "9-1",
        "type": "account_credited",
        "amount": MAX_AMOUNT,
    }
    untyped_effect = {
        "paging_token": "9-2",
        "weight": 1,
        "created_at": make_iso_timestamp(2),
        "unheard_of": [1],
    }
    return [
        message(
            make_consensus_timestamp(0, 0),
            body={"chunk_info": {"number": 1, "total": 2}},
        ),
        message(make_consensus_timestamp(0, 1), body='{"message":"cut', attempt=1),
        message(make_consensus_timestamp(0, 1), "c2Vjb25k", attempt=2),
        message(make_consensus_timestamp(0, 1), "dGhpcmQ=", attempt=3),
        message(make_consensus_timestamp(0, 2), status=None),
        message(make_consensus_timestamp(0, 2), body="[]", attempt=2),
        message(make_consensus_timestamp(0, 2), body="{} {}", attempt=3),
        message(make_consensus_timestamp(0, 2), body=None, attempt=5),
        make_response(
            "/api/v1/transactions/shared/stateproof", "stateproof", proof, attempt=4
        ),
        make_response("/api/v1/transactions/loop/stateproof", "stateproof", {}),
        make_response(
            "/api/v1/transactions/broken/stateproof", "stateproof", proof, status=404
        ),
        make_actions_response(loop_url, [0, 1], make_actions_url("loop", 1)),
        make_actions_response(
            make_actions_url("loop", 1), [], make_actions_url("loop", 2)
        ),
        make_actions_response(
            make_actions_url("loop", 2), [2], make_actions_url("loop", 1)
        ),
        make_actions_response(make_actions_url("loop", 9), [9], loop_url),
        make_actions_response(shared_url, [0]),
        make_actions_response(broken_url, [0], make_actions_url("broken", 0)),
        make_effects_response(
            make_effects_url(2), [credit_effect, untyped_effect], make_effects_url(2, 9)
        ),
        make_effects_response(make_effects_url(2), [untyped_effect], attempt=2),
        make_effects_response(make_effects_url(2, 9), [], make_effects_url(2, 9)),
        make_effects_response(
            make_effects_url(3), [credit_effect], make_effects_url(3, 9)
        ),
        make_response(
            make_effects_url(3, 9),
            "effects",
            '{"_embedded":{"records":[{"type":"trade"},',
        ),
        make_effects_response(
            make_effects_url(4), [{"type": ""}, {"type": "a/b", "limit": "1.0"}]
        ),
        make_response(make_effects_url(5), "effects", {"_embedded": {"records": None}}),
    ]


def _build_projects() -> list[Row]:
    hack_counts_by_cohort = {
        (None, "x"): [1, 1, 2, 0, None, 0, 5],
        ("unknown", "x"): [-1, 1],
        ("quiet", None): [0, None],
        ("Quiet ", None): [3],
        ("once", "x"): [1, 1],
        ("one in twenty", "x"): [2] + [0] * 19,
    }
    tvl_values = [0.0, 1e9, None, float("nan"), float("inf"), -1.0, 250.0]
    projects = [
        (cohort, hack_count)
        for cohort, counts in hack_counts_by_cohort.items()
        for hack_count in counts
    ]
    return [
        {
            "project_id": i,
            "project_name": EDGE_CASE_STRINGS[i % len(EDGE_CASE_STRINGS)],
            "category": category,
            "chain": chain,
            "tvl_usd": tvl_values[i % len(tvl_values)],
            "audits": i % 4 or None,
            "times_hacked": hack_count,
        }
        for i, ((category, chain), hack_count) in enumerate(projects)
    ]
