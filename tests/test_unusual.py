"""Unusual postings against a direct comparison of every posting with the earlier ones. All postings here are made up."""

from __future__ import annotations

import math
import random
import statistics
from datetime import date, timedelta

import pytest

from ledgerflow.plans.unusual import unusual_postings

POSTINGS = "account_id long, trans_id long, date string, amount double"
START = date(1996, 1, 1)


@pytest.fixture(scope="module")
def accounts(spark):
    return spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "account_id long")


def _found(spark, rows, accounts):
    return {row["trans_id"]: row for row in unusual_postings(spark.createDataFrame(rows, POSTINGS), accounts).collect()}


def _day(n: int) -> str:
    return f"{START + timedelta(days=n):%Y-%m-%d}"


def test_equals_a_direct_comparison(spark, accounts):
    rng = random.Random(3)
    plain = [(rng.choice([1, 2, 9]), i, rng.randrange(400), round(math.exp(rng.gauss(5, 0.4 + (i % 17 == 0) * 2)), 2)) for i in range(1500)]
    odd = [(1, 2000, _day(200), amount) for amount in (None, float("nan"), float("inf"), -5.0, 0.0)]
    odd += [(None, 2001, _day(200), 1e9), (1, 2002, None, 1e9), (1, 2003, "1996-02-31", 1e9)]
    found = _found(spark, [(a, i, _day(n), amount) for a, i, n, amount in plain] + odd, accounts)
    expected = {}
    for account, trans_id, day, amount in plain:
        earlier = [math.log(x) for a, _, n, x in plain if a == account and day - 90 <= n < day]
        if account != 9 and len(earlier) >= 20:
            score = (math.log(amount) - statistics.mean(earlier)) / statistics.stdev(earlier)
            if score > 3:
                expected[trans_id] = (account, _day(day), amount, len(earlier), math.exp(statistics.mean(earlier)), score)
    assert len(expected) > 10
    assert set(found) == set(expected)
    for trans_id, (account, day, amount, earlier, usual, score) in expected.items():
        row = found[trans_id]
        assert (row["account_id"], row["day"], row["amount"], row["earlier"]) == (account, day, amount, earlier)
        assert (row["usual_amount"], row["score"]) == (pytest.approx(usual), pytest.approx(score))


def test_near_equal_amounts_keep_their_digits_and_equal_ones_give_no_finding(spark, accounts):
    rows = [(1, i, _day(i), 100_000 + i % 2 / 100) for i in range(20)] + [(1, 20, _day(20), 100_000.04)]
    rows += [(2, 100 + i, _day(i), 50.0) for i in range(20)] + [(2, 120, _day(20), 9000.0)]
    logs = [math.log(amount) for _, i, _, amount in rows[:20]]
    found = _found(spark, rows, accounts)
    assert set(found) == {20}
    assert found[20]["score"] == pytest.approx((math.log(100_000.04) - statistics.mean(logs)) / statistics.stdev(logs), rel=1e-6)


def test_the_same_and_later_days_change_nothing(spark, accounts):
    rows = [(1, i, _day(i), 90.0 + i) for i in range(30)] + [(1, 30, _day(30), 5000.0)]
    first = _found(spark, rows, accounts)
    later = _found(spark, rows + [(1, 31 + i, _day(30 + i % 5), 5000.0 * (i + 1)) for i in range(50)], accounts)
    assert set(first) == {30} and later[30] == first[30]


def test_no_postings_give_no_findings(spark, accounts):
    assert _found(spark, [], accounts) == {}


def test_usual_size_is_not_added_up_again_for_each_day(spark):
    postings = spark.createDataFrame([], "account_id long, trans_id long, date string, amount double")
    rows = unusual_postings(postings, spark.createDataFrame([], "account_id long"))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    # The list of earlier days is folded for the deviation alone: to filter by it, and twice to give it out.
    assert 0 < plan.count("aggregate(") <= 3
