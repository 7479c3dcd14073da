"""The balance stream against the batch check, with late entries and restarts. All books here are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from ledgerflow.plans.books import balance_continuity
from ledgerflow.streaming import balances
from ledgerflow.streaming.balances import BalanceChecks


def books(count: int) -> list[tuple]:
    """Entries of a few accounts, some missing, repeated, or without what a check needs."""
    rng, rows, last = random.Random(count), [], {}
    for entry in range(count):
        account = rng.choice([1, 1, 1, 2, 3, None])
        kind, amount = rng.choice(["PRIJEM", "PRJIEM", "VYDAJ", "VYBER"]), round(rng.uniform(1, 99), 2)
        balance = round(last.get(account, 500.0) + (amount if kind[0] == "P" else -amount), 2)
        last[account] = balance
        row = (2 * entry, account, f"1995-01-{entry % 28 + 1:02}", kind, amount, balance, None, None)
        luck = rng.random()
        if luck < 0.05:
            continue
        if luck < 0.1:
            row = rng.choice([(*row[:3], None, *row[4:]), (*row[:4], None, *row[5:]), (*row[:5], float("nan"), None, None)])
        rows.append(row)
        if luck > 0.95:
            rows.append((2 * entry + 1, *row[1:]))
    return rows


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


class Stored:
    """State of one account in memory."""

    def __init__(self) -> None:
        self.value, self.values = None, {}

    def getValueState(self, *_):
        return self

    getMapState = getValueState

    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def getValue(self, key):
        return self.values[key]

    def updateValue(self, key, value):
        self.values[key] = value


@pytest.mark.parametrize("size", [1, 7, 300])
def test_chunks_are_split_and_neighbours_found_across_them(monkeypatch, size):
    monkeypatch.setattr(balances, "CHUNK", 5)
    rng = random.Random(size)
    rows = [(i, rng.choice([1.0, -1.0, float("nan")]), float(rng.randint(0, 3)), rng.randint(0, 2)) for i in range(300)]
    arrived = rng.sample(rows, len(rows))
    checks, latest = BalanceChecks(), {}
    checks.init(Stored())
    for begin in range(0, len(rows), size):
        batch = pd.DataFrame(arrived[begin : begin + size], columns=["id", "moved", "balance", "body"])
        for found in checks.handleInputRows((1,), iter([batch]), None):
            latest.update(zip(found["entry_id"], zip(found["previous_id"], found["finding"], strict=True), strict=True))
    entries = np.array(rows, balances._ENTRY)
    wanted = balances.judge(entries[:-1], entries[1:])[1]
    found = {entry: own for entry, own in latest.items() if own[1] is not None}
    assert found == {i + 1: (i, kind) for i, kind in enumerate(wanted) if kind is not None}
    assert max(map(len, (value[0] for value in checks.chunks.values.values()))) <= 5 * balances._ENTRY.itemsize


def test_an_account_without_changed_findings_gives_no_table():
    checks = BalanceChecks()
    checks.init(Stored())
    entries = pd.DataFrame({"id": [1, 2], "moved": [5.0, 5.0], "balance": [5.0, 10.0], "body": [1, 2]})
    assert not list(checks.handleInputRows((1,), iter([entries]), None))
