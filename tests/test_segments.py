"""Account segments on postings made up for these tests."""

from __future__ import annotations

from ledgerflow.plans.segments import account_segments

POSTINGS = "account_id long, type string, amount double"


def test_accounts_that_behave_alike_share_a_segment(spark):
    rows = []
    for account in range(100):
        kind = account % 5
        count, amount = [(2, 10.0), (2, 90000.0), (60, 10.0), (60, 90000.0), (12, 900.0)][kind]
        rows += [(account, "PRJIEM" if kind % 2 else "VYDAJ", -amount)] * count
    rows += [(0, "PRIJEM", None), (1, None, float("nan")), (None, "PRIJEM", 1.0), (999, "PRIJEM", 1.0)]
    accounts = spark.createDataFrame([(i,) for i in range(100)], "account_id long")
    found = {r["account_id"]: r for r in account_segments(spark.createDataFrame(rows, POSTINGS), accounts).collect()}
    assert set(found) == set(range(100))
    assert tuple(found[1])[1:4] == (2, 90000.0, 1.0) and tuple(found[0])[1:4] == (2, 10.0, 0.0)
    segments = [{found[a]["segment"] for a in range(kind, 100, 5)} for kind in range(5)]
    assert all(len(s) == 1 for s in segments) and set.union(*segments) == set(range(5))


def test_no_postings_give_no_rows(spark):
    accounts = spark.createDataFrame([(1,)], "account_id long")
    assert account_segments(spark.createDataFrame([], POSTINGS), accounts).count() == 0
