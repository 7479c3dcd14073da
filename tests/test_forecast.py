"""The arrears forecast on loans with a known signal. All loans and payments here are made up for the tests."""

from __future__ import annotations

import random

import pytest

from ledgerflow.plans.forecast import arrears_forecast, ranking_quality
from test_books import LEDGER, LOANS

STATUSES = "loan_id long, date string, status string"
CUTOFF = "1997-12-31"


def tables(count: int) -> tuple[list, list, list]:
    """Loans of which some pay only half for three months, and then fall into arrears."""
    rng = random.Random(6)
    loans, statuses, ledger = [], [], []
    for loan in range(count):
        start = rng.randint(0, 50)
        fall = start + rng.randint(4, 20) if loan % 3 == 0 else None
        day = lambda month, own=0: f"{1993 + (start + month) // 12}-{(start + month) % 12 + 1:02}-{10 + own}"
        loans.append((loan, loan, day(0), 6000.0, 60, 100.0, "D" if fall else "C"))
        statuses.append((loan, day(0), "C"))
        for month in range(1, 72 - start):
            short = fall is not None and fall - 3 <= start + month < fall
            if fall == start + month:
                statuses.append((loan, day(month, 5), "D"))
            ledger.append((len(ledger), loan, day(month), "VYDAJ", 50.0 if short else 100.0, 500.0, "LOAN_PAYMENT", loan))
    return loans, statuses, ledger


@pytest.fixture(scope="module")
def forecast(spark):
    def run(loans, statuses, ledger):
        frames = (spark.createDataFrame(rows, schema) for rows, schema in ((loans, LOANS), (statuses, STATUSES), (ledger, LEDGER)))
        return arrears_forecast(*frames, CUTOFF).checkpoint()

    return run


def test_scores_rank_later_arrears_and_know_nothing_later(forecast):
    loans, statuses, ledger = tables(600)
    scored = forecast(loans, statuses, ledger)
    assert ranking_quality(scored) > 0.7
    found = {row["loan_id"]: row["score"] for row in scored.collect()}
    running = {loan for loan, *_ in loans} - {loan for loan, day, status in statuses if status == "D" and day <= CUTOFF}
    assert set(found) == running - {loan for loan, _, day, *_ in loans if day > CUTOFF}
    # Other final statuses, other outcomes, other payments after the cut-off.
    loans = [(*row[:-1], "A") for row in loans]
    statuses = [row for row in statuses if row[1] <= CUTOFF] + [(loan, "1998-03-01", "B") for loan in range(0, 600, 2)]
    ledger = [row if row[2] <= CUTOFF else (*row[:4], 1.0, -900.0, *row[6:]) for row in ledger]
    changed = forecast(loans, statuses, ledger).collect()
    assert {row["loan_id"]: row["score"] for row in changed} == pytest.approx(found, abs=1e-5)
    assert {row["loan_id"] for row in changed if row["fell_into_arrears"]} == {loan for loan in found if loan % 2 == 0}


def test_without_earlier_outcomes_all_scores_are_equal(forecast):
    loans = [(loan, 1, "1997-06-01", 100.0, 12, 10.0, "C") for loan in (1, 2, 2)]
    statuses = [(1, "1997-06-01", "c "), (2, "970601", "C"), (2, "1998-12-31", "d"), (3, "1997-06-01", "C")]
    assert sorted(map(tuple, forecast(loans, statuses, []).collect())) == [(1, 0.0, False), (2, 0.0, True)]


def test_terms_of_a_later_day_change_no_score(forecast):
    loans, statuses, ledger = tables(300)
    # Loans short of money are overdrawn, so that balances matter; account 300 was overdrawn before the cut-off.
    ledger = [(*row[:5], -5.0 if row[4] < 100 else row[5], *row[6:]) for row in ledger]
    ledger.append((len(ledger), 300, "1997-11-10", "VYDAJ", 10.0, -900.0, None, None))
    for loan, account in ((300, 300), (301, 1)):
        loans.append((loan, account, "1998-02-01", 6000.0, 60, 100.0, "C"))
        statuses.append((loan, "1997-06-01", "C"))
    scores = {row["loan_id"]: row["score"] for row in forecast(loans, statuses, ledger).collect()}
    assert scores[300] == scores[301]
