"""Ledger and loan history figures against rows worked out by hand. All books here are made up for the tests."""

from __future__ import annotations

import pytest

from ledgerflow.plans import activity, books

LEDGER = "entry_id long, account_id long, date string, type string, amount double, balance double, k_symbol string, loan_id long"
LOANS = "loan_id long, account_id long, date string, amount double, duration int, payments double, status string"


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


@pytest.mark.parametrize("span", [2, 100_000])
def test_breaks_in_running_balances_are_found_across_spans(spark, span):
    ledger = spark.createDataFrame(
        [
            (1, 1, "1995-01-01", "PRIJEM", 10.0, 110.0, None, None),
            (3, 1, "1995-01-02", "VYBER", 20.0, 90.0, None, None),
            (4, 1, "1995-01-02", "VYBER", 20.0, 90.0, None, None),
            (7, 1, "1995-01-03", "PRJIEM", 5.0, 100.0, None, None),
            (8, 1, "1995-01-04", None, 5.0, 105.0, None, None),
            (9, 1, "1995-01-05", "VYDAJ", 5.0, 100.0, None, None),
            (2, 2, "1995-01-01", "VYDAJ", 1.0, 7.0, None, None),
            (5, None, "1995-01-01", "VYDAJ", 1.0, 7.0, None, None),
            (6, None, "1995-01-01", "VYDAJ", 1.0, 7.0, None, None),
        ],
        LEDGER,
    ).repartition(3)
    assert rows(books.balance_continuity(ledger, span), "entry_id") == [
        (1, 4, 3, 70.0, 20.0, "repeated"),
        (1, 7, 4, 95.0, 5.0, "gap"),
        (1, 8, 7, None, None, "unchecked"),
    ]


def test_quiet_days_carry_the_last_balance(spark):
    ledger = spark.createDataFrame(
        [
            (1, 1, "30.10.1998", "PRIJEM", 1.0, 50.0, None, None),
            (2, 1, "1998-10-30", "PRIJEM", 1.0, 100.0, None, None),
            (3, 1, "981216", "PRIJEM", 1.0, 300.0, None, None),
            (4, 1, "1999-01-01", "PRIJEM", 1.0, 0.0, None, None),
            (5, 1, "unknown", "PRIJEM", 1.0, 0.0, None, None),
            (6, 1, "1998-12-20", "PRIJEM", 1.0, None, None, None),
            (7, 9, "1998-12-20", "PRIJEM", 1.0, 1.0, None, None),
        ],
        LEDGER,
    )
    accounts = spark.createDataFrame([(1,), (1,), (None,)], "account_id long")
    december = (15 * 100.0 + 16 * 300.0) / 31
    assert rows(books.average_daily_balance(ledger, accounts), "month") == [
        (1, "1998-10", 2, 100.0, 100.0),
        (1, "1998-11", 30, 100.0, 100.0),
        (1, "1998-12", 31, pytest.approx(december), 100.0),
    ]


def test_payments_are_held_against_instalments(spark):
    loans = spark.createDataFrame(
        [
            (1, 1, "1998-01-31", 40.0, 4, 10.0, "A"),
            (1, 1, "1998-01-31", 40.0, 4, 10.0, "A"),
            (2, 1, "1998-12-01", 40.0, 4, 10.0, "C"),
            (3, 1, None, 40.0, 4, 10.0, "C"),
        ],
        LOANS,
    )
    ledger = spark.createDataFrame(
        [
            (1, 1, "1998-02-10", "VYBER", 10.0, 0.0, "LOAN_PAYMENT", 1),
            (2, 1, "1998-04-10", "VYBER", 4.0, 0.0, "LOAN_PAYMENT", 1),
            (3, 1, "1998-05-10", "VYBER", 26.0, 0.0, "LOAN_PAYMENT", 1),
            (4, 1, "1998-03-10", "VYBER", 10.0, 0.0, "HOUSEHOLD", 1),
        ],
        LEDGER,
    )
    assert rows(books.loan_payment_match(loans, ledger), "loan_id", "month") == [
        (1, "1998-02", 10.0, 10.0, 0.0, "paid"),
        (1, "1998-03", 10.0, 0.0, 10.0, "missed"),
        (1, "1998-04", 10.0, 4.0, 16.0, "short"),
        (1, "1998-05", 10.0, 26.0, 0.0, "paid"),
        (3, None, None, None, None, "unknown"),
    ]


def test_arrears_add_up_by_age_of_the_vintage(spark):
    loans = spark.createDataFrame(
        [(i, 1, d, 1.0, 1, 1.0, "A") for i, d in [(1, "1998-07-05"), (2, "980930"), (2, "980930"), (3, "01.12.1998"), (4, None)]],
        LOANS,
    )
    statuses = spark.createDataFrame(
        [(1, "1998-08-01", "D "), (1, "1998-09-01", "C"), (2, "1998-11-30", "b"), (3, "1998-12-05", "C")],
        "loan_id long, date string, status string",
    )
    assert rows(books.arrears_by_vintage(loans, statuses), "vintage", "age") == [
        ("1998Q3", 0, 2, 1, 0.5),
        ("1998Q3", 1, 2, 1, 0.5),
        ("1998Q3", 2, 2, 2, 1.0),
        ("1998Q3", 3, 2, 2, 1.0),
        ("1998Q4", 0, 1, 0, 0.0),
    ]


def test_ties_between_accounts_and_between_postings(spark):
    accounts = spark.createDataFrame([(1,), (2,), (2,), (3,)], "account_id long")
    postings = spark.createDataFrame(
        [
            (1, 2, "1995-01-02", 5.0),
            (3, 2, "1995-01-02", None),
            (3, 2, "1995-01-02", 7.0),
            (4, 1, "1995-01-01", 1.0),
            (5, 1, "1995-01-01\n", 2.0),
            (6, 1, None, 3.0),
            (7, 3, "1995-01-01", 4.0),
            (8, 9, "1995-01-01", 4.0),
            (9, None, "1995-01-01", 4.0),
        ],
        "trans_id long, account_id long, date string, balance double",
    )
    assert rows(activity.top_accounts_by_volume(postings, accounts, 2), "rank") == [(1, 1, 3), (2, 2, 3)]
    assert rows(activity.latest_balance_per_account(postings, accounts), "account_id") == [
        (1, "1995-01-01", 4, 1.0),
        (2, "1995-01-02", 3, 7.0),
        (3, "1995-01-01", 7, 4.0),
    ]
