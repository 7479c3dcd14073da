"""Monthly totals after several deliveries against totals over all postings. All postings here are made up for the tests."""

from __future__ import annotations

from pathlib import Path

from ledgerflow.plans.monthly_totals import account_months, read_totals, take_delivery
from test_books import rows

POSTINGS = "account_id long, date string, amount double"


def files(path: str) -> dict[str, float]:
    return {str(file): file.stat().st_mtime_ns for file in Path(path, "totals").rglob("*.parquet")}


def test_only_touched_months_are_replaced(spark, workdir):
    accounts = spark.createDataFrame([(1,), (2,), (2,)], "account_id long")
    first = [(1, "1998-01-05", 1.0), (1, "1998-01-06", None), (2, "1998-02-05", None), (1, "1998-02-07", 4.0), (1, None, 5.0), (9, "1998-03-01", 6.0)]
    second = [(1, "1998-01-31", 10.0), (2, "1998-03-01", 20.0), (2, "980401", 7.0), (9, "1998-02-01", 30.0)]
    parts = [spark.createDataFrame(part, POSTINGS) for part in (first, second)]
    take_delivery(parts[0], accounts, workdir, 1)
    before = files(workdir)
    for _ in range(2):
        # A delivery that is taken twice counts once.
        take_delivery(parts[1], accounts, workdir, 2)
        found = rows(read_totals(spark, workdir), "month", "account_id")
        assert found == [
            (None, 1, 1, 5.0, 2),
            (None, 2, 1, 7.0, 2),
            ("1998-01", 1, 3, 11.0, 2),
            ("1998-02", 1, 1, 4.0, 1),
            ("1998-02", 2, 1, None, 1),
            ("1998-03", 2, 1, 20.0, 2),
        ]
    after = files(workdir)
    assert {name for name in before if "month=1998-02" in name} == {name for name in before if after.get(name) == before[name]}
    whole = account_months(parts[0].union(parts[1]), accounts).select("month", "account_id", "postings", "amount_total")
    assert rows(whole, "month", "account_id") == [row[:4] for row in found]
