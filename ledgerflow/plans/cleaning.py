"""Referential-integrity cleaning of the banking tables.

``clean_transactions`` is the core batch step: the misspelt transaction type
is corrected and postings whose account does not exist are dropped. The
dropped rows are not lost: ``orphan_transactions`` returns exactly the
complement, with the reason, so cleaned plus quarantined rows always add up
to the input.

Scale: postings is by far the largest table and accounts grows with it, so
neither side is assumed broadcastable. The existence test is a semi join on
``account_id``, its complement an anti join, and Spark chooses broadcast or
sort-merge from the sizes it knows. In the sort-merge case adaptive
execution splits the partition of a hot account over several tasks. Filters
on postings columns are pushed below the join into the Parquet scan either
way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.catalog import CARDS, DISPOSITIONS, PAYMENT_ORDERS
from ledgerflow.functions.columns import TYPE_FIXES
from ledgerflow.operators.relational import filter_existing, missing_parent, replace_values


def clean_transactions(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Postings with the type fixed, restricted to existing accounts.

    Output: ``account_id`` first, then the other ten postings columns in
    declared order. Only ``type`` changes, and only when exactly ``PRJIEM``.
    """
    fixed = replace_values(postings, TYPE_FIXES, ["type"])
    return filter_existing(fixed, accounts, "account_id")


def orphan_transactions(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """The postings that cleaning drops, exactly as stored, plus ``reason``."""
    return missing_parent(postings, accounts, "account_id")


def orphan_loans(loans: DataFrame, accounts: DataFrame) -> DataFrame:
    """Loans whose account is null or unknown; they form the report's null district."""
    return missing_parent(loans, accounts, "account_id")


def clean_payment_orders(payment_orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Standing orders whose paying account exists; ``account_id`` first."""
    kept = filter_existing(payment_orders, accounts, "account_id")
    return kept.select("account_id", *[c for c in PAYMENT_ORDERS.column_names if c != "account_id"])


def orphan_payment_orders(payment_orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Standing orders whose paying account is null or unknown, with the reason.

    The quarantine beside ``clean_payment_orders``: together they split the
    orders table exactly.
    """
    return missing_parent(payment_orders, accounts, "account_id")


def clean_dispositions(dispositions: DataFrame, holders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Dispositions whose holder and account both exist, columns in source order."""
    kept = filter_existing(filter_existing(dispositions, holders, "client_id"), accounts, "account_id")
    return kept.select(*DISPOSITIONS.column_names)


def clean_cards(cards: DataFrame, dispositions: DataFrame) -> DataFrame:
    """Cards whose disposition exists, columns in source order."""
    return filter_existing(cards, dispositions, "disp_id").select(*CARDS.column_names)


# Reference SQL (DuckDB dialect) over views named after the tables.
CLEAN_TRANSACTIONS_SQL = """
SELECT account_id, trans_id, date,
       CASE WHEN type = 'PRJIEM' THEN 'PRIJEM' ELSE type END AS type,
       operation, amount, balance, k_symbol, branch, bank, account
FROM postings
WHERE account_id IN (SELECT account_id FROM accounts)
"""

FILTER_EXISTING_SQL = """
SELECT account_id, trans_id, amount
FROM postings
WHERE account_id IN (SELECT account_id FROM accounts)
"""

ORPHAN_TRANSACTIONS_SQL = """
SELECT p.*, CASE WHEN p.account_id IS NULL THEN 'null_account' ELSE 'unknown_account' END AS reason
FROM postings p
WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = p.account_id)
"""

ORPHAN_LOANS_SQL = """
SELECT l.*, CASE WHEN l.account_id IS NULL THEN 'null_account' ELSE 'unknown_account' END AS reason
FROM loans l
WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = l.account_id)
"""

CLEAN_PAYMENT_ORDERS_SQL = """
SELECT account_id, order_id, bank_to, account_to, amount, k_symbol
FROM payment_orders
WHERE account_id IN (SELECT account_id FROM accounts)
"""

ORPHAN_PAYMENT_ORDERS_SQL = """
SELECT o.*, CASE WHEN o.account_id IS NULL THEN 'null_account' ELSE 'unknown_account' END AS reason
FROM payment_orders o
WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = o.account_id)
"""

CLEAN_DISPOSITIONS_SQL = """
SELECT disp_id, client_id, account_id, type
FROM dispositions
WHERE client_id IN (SELECT client_id FROM holders)
  AND account_id IN (SELECT account_id FROM accounts)
"""

CLEAN_CARDS_SQL = """
SELECT card_id, disp_id, type, issued
FROM cards
WHERE disp_id IN (SELECT disp_id FROM dispositions)
"""

REPLACE_VALUES_SQL = """
SELECT trans_id, CASE WHEN type = 'PRJIEM' THEN 'PRIJEM' ELSE type END AS type, operation
FROM postings
"""
