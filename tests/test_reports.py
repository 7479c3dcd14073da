"""District means computed from per-account totals equal the means over formed pairs."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ledgerflow.operators.relational import group_avg
from ledgerflow.plans.reports import (
    avg_loan_by_district,
    avg_loan_by_district_status,
    pair_with_district,
)

LOANS = "loan_id bigint, account_id bigint, amount double, status string"
ACCOUNTS = "account_id bigint, district_id bigint"


def as_dict(rows, key_len=1):
    return {tuple(r[:key_len]): r[key_len:] for r in rows}


def close(a, b) -> bool:
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-12)


def test_copied_account_ids_and_odd_amounts(spark):
    # Made-up books: account 1 is copied over 500 accounts rows in two
    # districts, account 2 has many loans, account 3 only null amounts,
    # account 4 a NaN, account 5 a null district; loans 90 and 91 are orphans.
    accounts = (
        [(1, 10)] * 300 + [(1, 20)] * 200 + [(2, 10), (3, 30), (4, 40), (5, None), (None, 10)]
    )
    loans = (
        [(i, 2, float(i), "A") for i in range(1, 200)]
        + [(500, 1, 1000.0, "B"), (501, 1, None, "B"), (502, 3, None, "C"), (503, 4, float("nan"), "C")]
        + [(504, 4, 5.0, "c"), (505, 5, 7.0, "A"), (90, 99, 70.0, "D"), (91, None, 90.0, None)]
    )
    a = spark.createDataFrame(accounts, ACCOUNTS)
    l = spark.createDataFrame(loans, LOANS)
    pairs = pair_with_district(l, a, ["amount", "status"])
    want = as_dict(group_avg(pairs, "district_id", "amount", "average_amount").collect())
    got = as_dict(avg_loan_by_district(l, a).collect())
    assert want.keys() == got.keys()
    for key in want:
        assert close(got[key][0], want[key][0]), key
    assert got[(30,)][0] is None and math.isnan(got[(40,)][0])

    want_status = as_dict(
        pairs.groupBy("district_id", "status")
        .agg(F.count(F.lit(1)).alias("loans"), F.avg("amount").alias("average_amount"))
        .collect(),
        key_len=2,
    )
    got_status = as_dict(avg_loan_by_district_status(l, a).collect(), key_len=2)
    assert want_status.keys() == got_status.keys()
    for key in want_status:
        assert got_status[key][0] == want_status[key][0], key
        assert close(got_status[key][1], want_status[key][1]), key
