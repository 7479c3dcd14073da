"""The other side of the bank's payments: regular ones, distinct parties over time, and their rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import ANY_DAY_SQL, CREDIT_TYPES, DEBIT_TYPES, any_day, count_where, fixed_type, iso_month
from ledgerflow.operators.relational import filter_existing
from ledgerflow.session import checkpoint_root

# Registers of a distinct-count sketch, as a power of two: 16 KB a sketch, a standard error of 0.8 %.
LOG_REGISTERS = 14
# Share of its rank that a member passes on.
DAMPING = 0.85


def recurring_payments(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per existing account and counterparty with payments on three days or more: the usual gap, and when the next is due.

    Payments are regular if three quarters of the gaps between their days are
    within three days of the usual one, the lower median. Postings are cut down to the
    distinct days of each pair first, which the calendar bounds.
    """
    day = any_day("date")
    paid = postings.where(F.col("type").isin(*DEBIT_TYPES) & F.col("account").isNotNull() & day.isNotNull())
    days = paid.groupBy("account_id", "account").agg(F.sort_array(F.collect_set(day)).alias("days"))
    gaps = F.transform(
        F.sequence(F.lit(1), F.size("days") - 1), lambda i: F.date_diff(F.get("days", i), F.get("days", i - 1))
    )
    gap, close = F.col("usual_gap"), F.filter("gaps", lambda own: F.abs(own - F.col("usual_gap")) <= 3)
    return (
        filter_existing(days.where(F.size("days") >= 3), accounts, "account_id")
        .withColumn("gaps", gaps)
        .withColumn("usual_gap", F.get(F.sort_array("gaps"), F.expr("(size(gaps) - 1) div 2").cast("int")))
        .withColumn("regular", 4 * F.size(close) >= 3 * F.size("gaps"))
        .select(
            "account_id",
            "account",
            F.size("days").cast("long").alias("payments"),
            F.date_format(F.array_max("days"), "yyyy-MM-dd").alias("last_day"),
            "usual_gap",
            "regular",
            F.when(F.col("regular"), F.date_format(F.date_add(F.array_max("days"), gap), "yyyy-MM-dd")).alias("next_due"),
        )
    )


def monthly_counterparties(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per month: ``month`` and ``parties``, a sketch of the distinct counterparties of existing accounts, 16 KB at most."""
    month = iso_month("date")
    used = postings.where(F.col("account").isNotNull() & month.isNotNull()).select("account_id", month.alias("month"), "account")
    kept = filter_existing(used, accounts, "account_id")
    return kept.groupBy("month").agg(F.hll_sketch_agg("account", LOG_REGISTERS).alias("parties"))


def counterparties_in_spans(monthly: DataFrame) -> DataFrame:
    """Distinct counterparties from any month to any later one, from the stored summaries of the months.

    From each month on, the summaries are united one after another; a party
    that several of them hold counts once. Postings are not read again.
    """
    later = monthly.select(F.col("month").alias("to_month"), "parties")
    spans = monthly.select(F.col("month").alias("from_month")).join(later, F.col("from_month") <= F.col("to_month"))
    so_far = Window.partitionBy("from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, 0)
    united = F.hll_union_agg("parties").over(so_far)
    return spans.select("from_month", "to_month", F.hll_sketch_estimate(united).cast("double").alias("counterparties"))


def _passed_on(shares: DataFrame, giver: str, taker: str, weights: DataFrame | None) -> DataFrame:
    """Weight of each ``taker``: 1, and what the ``giver`` members pass to it."""
    given = shares.where(F.col(f"{giver}_share") > 0)
    weight = F.lit(1.0)
    if weights is not None:
        # A member that nobody pays weighs 1.
        given, weight = given.join(weights, giver, "left"), F.coalesce("weight", F.lit(1.0))
    return given.groupBy(taker).agg((1 + DAMPING * F.sum(weight * F.col(f"{giver}_share"))).alias("weight"))


def payment_shares(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each pair of account and counterparty that paid one another: number of payments, and their share of each payer's.

    ``account_id_share`` is the share of the account's payments that go to the
    counterparty, ``account_share`` the share of the counterparty's that go to the account.
    """
    kind = fixed_type("type")
    moved = postings.where(F.col("account").isNotNull() & kind.isin(*CREDIT_TYPES, *DEBIT_TYPES))
    pairs = moved.groupBy("account_id", "account").agg(
        count_where(kind.isin(*DEBIT_TYPES)).alias("sent"), count_where(kind.isin(*CREDIT_TYPES)).alias("received")
    )
    pairs = filter_existing(pairs, accounts, "account_id")
    sent = pairs.groupBy("account_id").agg(F.sum("sent").alias("all_sent"))
    received = pairs.groupBy("account").agg(F.sum("received").alias("all_received"), F.sum(F.col("sent") + F.col("received")).alias("payments"))
    return pairs.join(sent, "account_id").join(received, "account").select(
        "account_id",
        "account",
        "payments",
        F.try_divide("sent", "all_sent").alias("account_id_share"),
        F.try_divide("received", "all_received").alias("account_share"),
    )


def counterparty_rank(postings: DataFrame, accounts: DataFrame, tolerance: float = 1e-4, rounds_at_once: int = 3) -> DataFrame:
    """Rank of every counterparty in the network of payments, where being paid by well-paid members counts more.

    Each member passes 85 % of its rank to those it pays, by number of payments.
    What members without payments pass to all alike, and the equal part of every
    member, only scale the ranks; so members start from 1 and are scaled to a sum of 1 at
    the end. Accounts only pay counterparties and are paid by them, so one
    round updates both sides in turn. Rounds end when no weight changes by more than
    ``tolerance``, relative.
    """
    spark = postings.sparkSession
    checkpoint_root(spark)
    shares = payment_shares(postings, accounts).checkpoint()
    weights, change = None, 1.0
    while change > tolerance:
        for _ in range(rounds_at_once):
            before = weights
            weights = _passed_on(shares, "account_id", "account", _passed_on(shares, "account", "account_id", weights))
        compared = weights.join(before.withColumnRenamed("weight", "before"), "account", "left")
        weights = compared.withColumn("change", F.col("weight") / F.coalesce("before", F.lit(1.0)) - 1).checkpoint()
        change = weights.agg(F.max(F.abs("change"))).first()[0] or 0.0
        weights = weights.select("account", "weight")
    members = shares.groupBy("account").agg(F.max("payments").alias("payments")).join(weights, "account", "left")
    members = members.withColumn("weight", F.coalesce("weight", F.lit(1.0)))
    owners = shares.select("account_id").distinct().join(_passed_on(shares, "account", "account_id", weights), "account_id", "left")
    total = members.select("weight").union(owners.select(F.coalesce("weight", F.lit(1.0)))).agg(F.sum("weight")).first()[0]
    return members.select("account", "payments", (F.col("weight") / F.lit(total)).alias("rank"))


# Reference SQL (DuckDB dialect) over views named after the tables.
RECURRING_PAYMENTS_SQL = f"""
WITH days AS (
    SELECT DISTINCT account_id, account, {ANY_DAY_SQL.format("date")} AS day
    FROM postings
    WHERE type IN ('VYDAJ', 'VYBER') AND account IS NOT NULL AND account_id IN (SELECT account_id FROM accounts)
),
gaps AS (
    SELECT account_id, account, day, day - lag(day) OVER (PARTITION BY account_id, account ORDER BY day) AS gap
    FROM days WHERE day IS NOT NULL
),
pairs AS (
    SELECT account_id, account, count(*) AS payments, max(day) AS last_day, list(gap) FILTER (gap IS NOT NULL) AS gaps,
           quantile_disc(gap, 0.5) AS usual_gap
    FROM gaps GROUP BY account_id, account HAVING count(*) >= 3
),
judged AS (
    SELECT *, 4 * len(list_filter(gaps, lambda gap: abs(gap - usual_gap) <= 3)) >= 3 * len(gaps) AS regular FROM pairs
)
SELECT account_id, account, payments, strftime(last_day, '%Y-%m-%d') AS last_day, usual_gap::INTEGER AS usual_gap, regular,
       CASE WHEN regular THEN strftime(last_day + usual_gap::INTEGER, '%Y-%m-%d') END AS next_due
FROM judged
"""
