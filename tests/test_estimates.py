"""Compare approximate aggregates to exact results on groups large enough to compress sketches."""

import random
from bisect import bisect_left, bisect_right

from ledgermill.plans.networks.rollup import QUANTILES, approx_fee_quantiles
from ledgermill.plans.xrp.addresses import approx_active_addresses
from tests.samples import hbar, make_consensus_timestamp, make_xlm_transaction, xrp


def test_active_addresses_are_within_five_percent_and_zero_is_exact(spark, land):
    rng = random.Random(11)
    accounts_by_day = {
        day: {f"r{rng.randrange(60_000)}" for _ in range(20_000)} for day in (3, 4, 9)
    }
    accounts_by_day[20] = {""}
    active_rows = [
        xrp(day, account)
        for day, accounts in accounts_by_day.items()
        for account in accounts
    ]
    excluded_rows = [xrp(1, "Z", "UNLModify"), xrp(2, None), xrp(31, "Z", None)]
    estimates = approx_active_addresses(
        spark, land(xrp_transactions=active_rows + excluded_rows)
    ).collect()

    assert len(estimates) == 31 * 3
    for date, window_days, estimate in estimates:
        days = range(date.day - window_days + 1, date.day + 1)
        exact_count = len(set().union(*(accounts_by_day.get(day, ()) for day in days)))
        assert abs(estimate - exact_count) <= 0.05 * exact_count, (date, window_days)


def test_fee_quantiles_are_observed_fees_within_half_percent_rank_error(spark, land):
    rng = random.Random(13)
    fees = {"XRP": [int(rng.lognormvariate(8, 3)) for _ in range(30_000)]}
    source = land(
        xrp_transactions=[xrp(1, "A", fee=fee) for fee in [*fees["XRP"], None]],
        hbar_transactions=[hbar(make_consensus_timestamp(1), charged_tx_fee=2**53 + 1)]
        * 2,
        xlm_transactions=[
            make_xlm_transaction(2, fee_charged=0),
            make_xlm_transaction(3, fee_charged=None),
            make_xlm_transaction(4),
        ],
    )
    fees |= {"Hedera": [2**53 + 1], "Stellar": [0, 100]}
    estimates = approx_fee_quantiles(spark, source).collect()

    assert {row.network for row in estimates} == set(fees)
    for row in estimates:
        sorted_fees = sorted(fees[row.network])
        assert (row.fee_count, row.min_fee, row.max_fee) == (
            len(sorted_fees),
            sorted_fees[0],
            sorted_fees[-1],
        )
        for column, quantile in QUANTILES.items():
            assert row[column] in sorted_fees
            assert (
                bisect_left(sorted_fees, row[column])
                <= (quantile + 0.005) * len(sorted_fees) + 1
            )
            assert (
                bisect_right(sorted_fees, row[column])
                >= (quantile - 0.005) * len(sorted_fees) - 1
            )
