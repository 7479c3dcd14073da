"""Loan status by day and survival curves against rows worked out by hand. All books here are made up for the tests."""

from __future__ import annotations

import pytest

from ledgerflow.plans.loan_history import arrears_survival, entry_loan_status
from test_books import LEDGER, rows

STATUSES = "loan_id long, date string, status string"


def test_payments_take_the_status_of_their_day(spark):
    statuses = spark.createDataFrame(
        [
            (1, "1995-03-01", "C"), (1, "950601", " d "), (1, "01.06.1995", "B"), (1, "950601", " d "), (1, "1995-09-01", "C"),
            (1, None, "B"), (1, "1995-01-01", None), (2, "1995-01-01", "C"),
        ],
        STATUSES,
    )
    days = ["1995-02-28", "1995-03-01", "1995-05-31", "950601", "31.08.1995", "1998-01-01", "soon"]
    entries = [(i, 1, day, "VYDAJ", 10.0, 0.0, "LOAN_PAYMENT", 1) for i, day in enumerate(days)]
    entries += [
        (10, 9, "1995-01-01", "VYDAJ", None, 0.0, "LOAN_PAYMENT", 2), (11, 1, "1995-07-01", "VYDAJ", 1.0, 0.0, "LOAN_PAYMENT", None),
        (12, 1, "1995-07-01", "VYDAJ", 1.0, 0.0, "LOAN_PAYMENT", 77), (13, 1, "1995-07-01", "VYDAJ", 1.0, 0.0, "HOUSEHOLD", 1),
    ]
    found = rows(entry_loan_status(spark.createDataFrame(entries, LEDGER).repartition(3), statuses), "entry_id")
    assert [(entry, day, status, since) for entry, _, day, _, status, since in found] == [
        (0, "1995-02-28", None, None),
        (1, "1995-03-01", "C", "1995-03-01"),
        (2, "1995-05-31", "C", "1995-03-01"),
        (3, "1995-06-01", "D", "1995-06-01"),
        (4, "1995-08-31", "D", "1995-06-01"),
        (5, "1998-01-01", "C", "1995-09-01"),
        (6, None, None, None),
        (10, "1995-01-01", "C", "1995-01-01"),
        (11, "1995-07-01", None, None),
        (12, "1995-07-01", None, None),
    ]


def test_running_and_finished_loans_count_while_they_are_observed(spark):
    # Ages at the end: 1 fell after 1 month; 2 finished after 1; 3 runs for 3; 4 fell after 3; 5 fell and finished on one day.
    loans = [(1, "1998-01-31"), (2, "1998-01-01"), (3, "1998-09-30"), (4, "1998-02-01"), (4, "1998-03-01"), (5, "980701"), (6, None), (7, "1999-01-01")]
    statuses = [
        (1, "1998-02-01", "D "), (1, "1998-12-01", "B"), (2, "1998-02-28", "a"), (2, "1998-05-01", "D"), (3, "1999-02-01", "D"),
        (4, "1998-05-31", "b"), (5, "1998-07-02", "A"), (5, "1998-07-02", "B"), (6, "1998-01-01", "D"), (99, "1998-01-01", "D"),
    ]
    found = arrears_survival(
        spark.createDataFrame([*loans, loans[0]], "loan_id long, date string"), spark.createDataFrame([*statuses, statuses[0]], STATUSES)
    )
    assert rows(found, "age") == [
        (0, 5, 1, pytest.approx(0.8)),
        (1, 4, 1, pytest.approx(0.6)),
        (2, 2, 0, pytest.approx(0.6)),
        (3, 2, 1, pytest.approx(0.3)),
    ]


def test_no_loans_give_no_curve(spark):
    nothing = spark.createDataFrame([], "loan_id long, date string")
    assert arrears_survival(nothing, spark.createDataFrame([], STATUSES)).count() == 0
