"""Counterparty jobs against planted payments and a dense solution. All postings here are made up for the tests."""

from __future__ import annotations

import random
from datetime import date, timedelta

import numpy as np
import pytest

from ledgerflow.plans.counterparties import (
    counterparties_in_spans,
    counterparty_rank,
    monthly_counterparties,
    recurring_payments,
)

POSTINGS = "account_id long, account long, date string, type string"


@pytest.fixture(scope="module")
def accounts(spark):
    return spark.createDataFrame([(1,), (1,), (2,), (3,), (4,), (None,)], "account_id long")


def test_monthly_payments_are_regular_and_scattered_ones_are_not(spark, accounts):
    rent = [date(1996, month, 5 + month % 3) for month in range(1, 13)]
    scattered = [date(1996, 1, 1) + timedelta(days=n) for n in (0, 3, 40, 41, 90, 200)]
    rows = [(1, 10, f"{day:%Y-%m-%d}", "VYDAJ") for day in rent] + [(1, 10, f"{rent[3]:%y%m%d}", "VYBER")]
    rows += [(1, 20, f"{day:%d.%m.%Y}", "VYDAJ") for day in scattered]
    # Two days only, credits, an unknown account, and no readable day.
    rows += [(2, 10, f"1996-01-0{i % 2 + 1}", "VYDAJ") for i in range(6)] + [(2, 30, f"1996-01-0{i}", "PRIJEM") for i in range(1, 9)]
    rows += [(9, 10, f"1996-01-0{i}", "VYDAJ") for i in range(1, 9)] + [(3, 10, None, "VYDAJ")] * 5
    found = recurring_payments(spark.createDataFrame(rows, POSTINGS), accounts).orderBy("account").collect()
    assert [tuple(row) for row in found] == [
        (1, 10, 12, "1996-12-05", 31, True, "1997-01-05"),
        (1, 20, 6, "1996-07-19", 37, False, None),
    ]


def test_spans_of_months_count_a_returning_party_once(spark, accounts):
    rng, seen, rows = random.Random(4), {}, []
    for month in ("1995-12", "1996-02", "1996-03", "1997-01", "1998-06"):
        seen[month] = set(rng.sample(range(6000), 3000))
        rows += [(rng.randint(1, 4), party, f"{month}-10", "VYDAJ") for party in seen[month]]
    rows += [(9, 7000 + i, "1995-12-01", "VYDAJ") for i in range(2000)] + [(1, 8000 + i, "951201", None) for i in range(2000)]
    monthly = monthly_counterparties(spark.createDataFrame(rows, POSTINGS), accounts)
    found = {(a, b): n for a, b, n in counterparties_in_spans(monthly).collect()}
    months = sorted(seen)
    assert set(found) == {(a, b) for a in months for b in months if a <= b}
    for (a, b), n in found.items():
        assert n == pytest.approx(len(set().union(*(seen[m] for m in months if a <= m <= b))), rel=0.05)


def test_ranks_equal_a_dense_solution(spark, accounts):
    rng = random.Random(8)
    kinds = ["PRIJEM", "PRJIEM", "VYDAJ", "VYBER", "prijem", None]
    # Party 1 has the number of an account, 50 only pays, 51 is only paid, and 52 has no payments of a known kind.
    rows = [(rng.choice([1, 2, 3, 4, 9]), rng.choice([1, *range(10, 30)]), None, rng.choice(kinds)) for _ in range(300)]
    rows += [(1, 50, None, "PRIJEM"), (2, 51, None, "VYDAJ"), (3, 52, None, "prijem"), (3, None, None, "VYDAJ")]
    members, moves = {}, []
    for account, party, _, kind in rows:
        if account != 9 and party is not None and kind in kinds[:4]:
            ends = [members.setdefault(("account", account), len(members)), members.setdefault(("party", party), len(members))]
            moves.append(ends[::-1] if kind in kinds[:2] else ends)
    size = len(members)
    passed = np.zeros((size, size))
    for giver, taker in moves:
        passed[taker, giver] += 1
    passed = np.where(passed.sum(0) > 0, passed / np.maximum(passed.sum(0), 1), 1 / size)
    ranks = np.linalg.solve(np.eye(size) - 0.85 * passed, np.full(size, 0.15 / size))
    found = {row["account"]: (row["payments"], row["rank"]) for row in counterparty_rank(spark.createDataFrame(rows, POSTINGS), accounts).collect()}
    assert found == {
        party: (sum(members[side, party] in move for move in moves), pytest.approx(ranks[at], rel=1e-3))
        for (side, party), at in members.items()
        if side == "party"
    }


def test_no_postings_give_no_ranks(spark, accounts):
    assert counterparty_rank(spark.createDataFrame([], POSTINGS), accounts).count() == 0
