"""Account activity figures over the cleaned transactions.

Every figure here is defined over ``clean_transactions`` rows, that is,
postings of accounts that exist. Because whether a posting survives
cleaning depends only on its ``account_id``, each job first aggregates
postings per account (and whatever finer key it needs), then applies the
existence filter to those per-account partial results, and only then rolls
up. This is eager aggregation below the join: the hash aggregate's
map-side partial step collapses the rows of a hot account inside each task,
so the shuffle carries one row per account and key instead of one per
posting, and the semi join works on a table the size of accounts. Results
are identical to filtering first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import (
    CREDIT_TYPES,
    DEBIT_TYPES,
    fixed_type,
    is_iso_day,
    iso_month,
    sum_where,
)
from ledgerflow.operators.relational import filter_existing

# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01


def _rows():
    return F.count(F.lit(1))


def _with_account(postings: DataFrame) -> DataFrame:
    return postings.where(F.col("account_id").isNotNull())


def avg_transaction_by_account(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Cleaned-transaction count and mean amount per existing account."""
    per_account = _with_account(postings).groupBy("account_id").agg(
        _rows().alias("postings"), F.avg("amount").alias("average_amount")
    )
    return filter_existing(per_account, accounts, "account_id")


def top_accounts_by_volume(postings: DataFrame, accounts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` existing accounts with the most postings; ties go to the smaller id.

    ``orderBy(...).limit(n)`` plans as a per-task top-n followed by a merge
    of at most n rows per task, so nothing unbounded reaches one task.
    """
    counts = filter_existing(
        _with_account(postings).groupBy("account_id").agg(_rows().alias("postings")),
        accounts,
        "account_id",
    )
    order = [F.col("postings").desc(), F.col("account_id").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "account_id", "postings"
    )


def latest_balance_per_account(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Balance after each existing account's latest ``YYYY-MM-DD``-dated posting.

    Latest means greatest date, then greatest ``trans_id``; among rows tied
    on both, the greatest non-null balance. A single ``max`` over the struct
    (date, trans_id, balance) expresses exactly that order (nulls sort
    lowest), and being an aggregate it is computed partially in each task:
    arrival order does not matter and no per-account sort is needed.
    """
    dated = _with_account(postings).where(is_iso_day("date"))
    latest = dated.groupBy("account_id").agg(
        F.max(F.struct("date", "trans_id", "balance")).alias("latest")
    )
    return filter_existing(latest, accounts, "account_id").select(
        "account_id", "latest.date", "latest.trans_id", "latest.balance"
    )


def month_end_balances(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Balance after the last cleaned posting of each account and calendar month.

    The statement balance per month: over ``YYYY-MM-DD``-dated postings of
    existing accounts, the last posting of a month is the one with the
    greatest date, then the greatest ``trans_id``; among rows tied on both,
    the greatest non-null balance. Like ``latest_balance_per_account`` this
    is one ``max`` over a struct, computed partially in every task.
    """
    dated = _with_account(postings).where(is_iso_day("date"))
    last = dated.groupBy("account_id", iso_month("date").alias("month")).agg(
        F.max(F.struct("date", "trans_id", "balance")).alias("last")
    )
    return filter_existing(last, accounts, "account_id").select(
        "account_id", "month", "last.date", "last.trans_id", "last.balance"
    )


def district_activity(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per home district: active accounts, their cleaned postings, credits and debits.

    Each distinct (account, district) pair of accounts counts once; an
    account listed under two districts counts in both. Postings are
    aggregated per account first, so the join and the roll-up see one row
    per account.
    """
    t = fixed_type("type")
    per_account = _with_account(postings).groupBy("account_id").agg(
        _rows().alias("postings"),
        sum_where(t.isin(*CREDIT_TYPES), "amount").alias("credits"),
        sum_where(t.isin(*DEBIT_TYPES), "amount").alias("debits"),
    )
    homes = accounts.where(F.col("account_id").isNotNull()).select("account_id", "district_id").distinct()
    return (
        homes.join(per_account, "account_id", "inner")
        .groupBy("district_id")
        .agg(
            _rows().alias("active_accounts"),
            F.sum("postings").alias("postings"),
            F.sum("credits").alias("credits"),
            F.sum("debits").alias("debits"),
        )
    )


def monthly_volume_by_type(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count and total amount of cleaned transactions per (month, fixed type)."""
    per_account = (
        _with_account(postings)
        .select("account_id", iso_month("date").alias("month"), fixed_type("type").alias("type"), "amount")
        .groupBy("account_id", "month", "type")
        .agg(_rows().alias("n"), F.sum("amount").alias("amount_total"))
    )
    return (
        filter_existing(per_account, accounts, "account_id")
        .groupBy("month", "type")
        .agg(F.sum("n").alias("n"), F.sum("amount_total").alias("amount_total"))
    )


def counterparty_bank_totals(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per counterparty bank: cleaned postings, their total and distinct counterparty accounts."""
    # Counterparties hardly repeat within an account, so grouping before the
    # existence check would not save rows.
    narrow = postings.where(F.col("bank").isNotNull()).select("account_id", "bank", "account", "amount")
    return (
        filter_existing(narrow, accounts, "account_id")
        .groupBy("bank")
        .agg(
            _rows().alias("postings"),
            F.sum("amount").alias("amount_total"),
            F.countDistinct("account").alias("counterparties"),
        )
    )


def approx_distinct_accounts_by_district(
    postings: DataFrame, accounts: DataFrame, rsd: float = DISTINCT_RSD
) -> DataFrame:
    """Estimated distinct active accounts per district, from a HyperLogLog++ sketch.

    An account is active when it has a cleaned transaction. The distinct
    posting account ids (a partial aggregate, so the hot account is one row
    per task) select the accounts rows; each keeps its own district.
    """
    active = _with_account(postings).select("account_id").distinct()
    homes = (
        accounts.select("account_id", "district_id")
        .distinct()
        .join(active, on="account_id", how="left_semi")
    )
    return homes.groupBy("district_id").agg(
        F.approx_count_distinct("account_id", rsd).cast("double").alias("active_accounts")
    )


def account_profile(
    accounts: DataFrame,
    postings: DataFrame,
    loans: DataFrame,
    payment_orders: DataFrame,
    dispositions: DataFrame,
) -> DataFrame:
    """One row per account: district, posting counts and totals, loans, orders, owners.

    Each input is aggregated to one row per account first; the five results
    share the same hash partitioning on ``account_id``, so the joins that
    stitch them together add no further shuffle.
    """
    t = fixed_type("type")
    base = (
        accounts.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.min("district_id").alias("district_id"))
    )
    activity = _with_account(postings).groupBy("account_id").agg(
        _rows().alias("postings"),
        sum_where(t.isin(*CREDIT_TYPES), "amount").alias("credits"),
        sum_where(t.isin(*DEBIT_TYPES), "amount").alias("debits"),
    )
    loan_counts = loans.groupBy("account_id").agg(F.countDistinct("loan_id").alias("loans"))
    order_counts = payment_orders.groupBy("account_id").agg(F.countDistinct("order_id").alias("orders"))
    owner_counts = (
        dispositions.where(F.col("type") == F.lit("OWNER"))
        .groupBy("account_id")
        .agg(F.countDistinct("client_id").alias("owners"))
    )
    profile = (
        base.join(activity, "account_id", "left")
        .join(loan_counts, "account_id", "left")
        .join(order_counts, "account_id", "left")
        .join(owner_counts, "account_id", "left")
    )
    zero = F.lit(0).cast("bigint")
    return profile.select(
        "account_id",
        "district_id",
        F.coalesce("postings", zero).alias("postings"),
        "credits",
        "debits",
        F.coalesce("loans", zero).alias("loans"),
        F.coalesce("orders", zero).alias("orders"),
        F.coalesce("owners", zero).alias("owners"),
    )


def transaction_type_counts(postings: DataFrame) -> DataFrame:
    """Each stored type value, what cleaning turns it into, and how often it occurs."""
    return postings.groupBy("type").agg(_rows().alias("n")).select(
        "type", fixed_type("type").alias("recoded"), "n"
    )


def order_totals_by_symbol(payment_orders: DataFrame) -> DataFrame:
    """Standing orders counted and summed per stored payment purpose."""
    return payment_orders.groupBy("k_symbol").agg(
        _rows().alias("orders"), F.sum("amount").alias("amount_total")
    )


# Reference SQL (DuckDB dialect) over views named after the tables.
_CLEANED = """
cleaned AS (
  SELECT account_id, trans_id, date,
         CASE WHEN type = 'PRJIEM' THEN 'PRIJEM' ELSE type END AS type,
         operation, amount, balance, k_symbol, branch, bank, account
  FROM postings WHERE account_id IN (SELECT account_id FROM accounts)
)"""

AVG_TRANSACTION_BY_ACCOUNT_SQL = f"""
WITH {_CLEANED}
SELECT account_id, count(*) AS postings, avg(amount) AS average_amount
FROM cleaned GROUP BY account_id
"""

TOP_ACCOUNTS_BY_VOLUME_SQL = f"""
WITH {_CLEANED}, counts AS (SELECT account_id, count(*) AS postings FROM cleaned GROUP BY account_id)
SELECT CAST(row_number() OVER (ORDER BY postings DESC, account_id) AS INTEGER) AS rank,
       account_id, postings
FROM counts ORDER BY postings DESC, account_id LIMIT 10
"""

LATEST_BALANCE_PER_ACCOUNT_SQL = f"""
WITH {_CLEANED}, dated AS (
  SELECT * FROM cleaned WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
), last AS (
  SELECT account_id, max(date) AS date FROM dated GROUP BY account_id
), last_id AS (
  SELECT d.account_id, d.date, max(d.trans_id) AS trans_id
  FROM dated d JOIN last l ON d.account_id = l.account_id AND d.date = l.date
  GROUP BY d.account_id, d.date
)
SELECT i.account_id, i.date, i.trans_id, max(d.balance) AS balance
FROM last_id i JOIN dated d
  ON d.account_id = i.account_id AND d.date = i.date AND d.trans_id = i.trans_id
GROUP BY i.account_id, i.date, i.trans_id
"""

MONTHLY_VOLUME_BY_TYPE_SQL = f"""
WITH {_CLEANED}
SELECT CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN substr(date, 1, 7) END AS month,
       type, count(*) AS n, sum(amount) AS amount_total
FROM cleaned GROUP BY 1, 2
"""

MONTH_END_BALANCES_SQL = f"""
WITH {_CLEANED}, ranked AS (
  SELECT account_id, substr(date, 1, 7) AS month, date, trans_id, balance,
         row_number() OVER (PARTITION BY account_id, substr(date, 1, 7)
                            ORDER BY date DESC, trans_id DESC, balance DESC NULLS LAST) AS rn
  FROM cleaned WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
)
SELECT account_id, month, date, trans_id, balance FROM ranked WHERE rn = 1
"""

DISTRICT_ACTIVITY_SQL = """
WITH homes AS (SELECT DISTINCT account_id, district_id FROM accounts WHERE account_id IS NOT NULL),
fixed AS (
  SELECT account_id, amount, CASE WHEN type = 'PRJIEM' THEN 'PRIJEM' ELSE type END AS type
  FROM postings WHERE account_id IS NOT NULL
), per AS (
  SELECT account_id, count(*) AS postings,
         sum(CASE WHEN type = 'PRIJEM' THEN amount END) AS credits,
         sum(CASE WHEN type IN ('VYDAJ', 'VYBER') THEN amount END) AS debits
  FROM fixed GROUP BY account_id
)
SELECT h.district_id, count(*) AS active_accounts, sum(p.postings) AS postings,
       sum(p.credits) AS credits, sum(p.debits) AS debits
FROM homes h JOIN per p ON h.account_id = p.account_id
GROUP BY h.district_id
"""

COUNTERPARTY_BANK_TOTALS_SQL = f"""
WITH {_CLEANED}
SELECT bank, count(*) AS postings, sum(amount) AS amount_total, count(DISTINCT account) AS counterparties
FROM cleaned WHERE bank IS NOT NULL GROUP BY bank
"""

ACCOUNT_PROFILE_SQL = """
WITH base AS (
  SELECT account_id, min(district_id) AS district_id FROM accounts
  WHERE account_id IS NOT NULL GROUP BY account_id
), fixed AS (
  SELECT account_id, amount, CASE WHEN type = 'PRJIEM' THEN 'PRIJEM' ELSE type END AS type FROM postings
), act AS (
  SELECT account_id, count(*) AS postings,
         sum(CASE WHEN type = 'PRIJEM' THEN amount END) AS credits,
         sum(CASE WHEN type IN ('VYDAJ', 'VYBER') THEN amount END) AS debits
  FROM fixed GROUP BY account_id
), ln AS (SELECT account_id, count(DISTINCT loan_id) AS loans FROM loans GROUP BY account_id),
od AS (SELECT account_id, count(DISTINCT order_id) AS orders FROM payment_orders GROUP BY account_id),
ow AS (SELECT account_id, count(DISTINCT client_id) AS owners FROM dispositions
       WHERE type = 'OWNER' GROUP BY account_id)
SELECT b.account_id, b.district_id, coalesce(act.postings, 0) AS postings, act.credits, act.debits,
       coalesce(ln.loans, 0) AS loans, coalesce(od.orders, 0) AS orders, coalesce(ow.owners, 0) AS owners
FROM base b
LEFT JOIN act ON b.account_id = act.account_id
LEFT JOIN ln ON b.account_id = ln.account_id
LEFT JOIN od ON b.account_id = od.account_id
LEFT JOIN ow ON b.account_id = ow.account_id
"""

TRANSACTION_TYPE_COUNTS_SQL = """
SELECT type, CASE WHEN type = 'PRJIEM' THEN 'PRIJEM' ELSE type END AS recoded, count(*) AS n
FROM postings GROUP BY type
"""

ORDER_TOTALS_BY_SYMBOL_SQL = """
SELECT k_symbol, count(*) AS orders, sum(amount) AS amount_total FROM payment_orders GROUP BY k_symbol
"""
