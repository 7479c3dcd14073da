"""Checks and figures over the ledger, whose entries carry a running balance, and over loans in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import CREDIT_TYPES, DEBIT_TYPES, any_day, fixed_type, is_number
from ledgerflow.operators.relational import filter_existing

# The books are complete up to this day.
LAST_DAY = "1998-12-31"
# Entry numbers that one task compares at a time; bounds the rows of a hot account in a task.
SPAN = 100_000


def _months(start: Column, end: Column) -> Column:
    """First days of the months from ``start`` to ``end``; none if ``end`` comes first."""
    months = F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("interval 1 month"))
    return F.when(F.trunc(start, "month") <= F.trunc(end, "month"), months)


def month_number(day: Column) -> Column:
    """Calendar months since year 0."""
    return F.year(day) * 12 + F.month(day)


def balance_continuity(ledger: DataFrame, span: int = SPAN) -> DataFrame:
    """Entries whose balance does not follow from the account's entry before.

    The entry before is found within spans of entry numbers, and across them
    from the last entry of each span, so an account with very many entries is
    spread over tasks. ``finding`` is ``repeated`` where an entry equals the
    one before in all but its number, ``unchecked`` where type, amount or a
    balance is missing, else ``gap``.
    """
    columns = ledger.columns
    rows = ledger.where(F.col("account_id").isNotNull()).withColumn("span", F.floor(F.col("entry_id") / span))
    entry = F.struct(*columns)
    ends = rows.groupBy("account_id", "span").agg(F.max_by(entry, "entry_id").alias("last"))
    carried = ends.select(
        "account_id", "span", F.lag("last").over(Window.partitionBy("account_id").orderBy("span")).alias("carried")
    )
    before = F.lag(entry).over(Window.partitionBy("account_id", "span").orderBy("entry_id"))
    paired = (
        rows.withColumn("before", before)
        .join(carried, ["account_id", "span"], "left")
        .withColumn("before", F.coalesce("before", "carried"))
        .where(F.col("before").isNotNull())
    )
    kind, amount, balance, last = fixed_type("type"), F.col("amount"), F.col("balance"), F.col("before.balance")
    signed = F.when(kind.isin(*CREDIT_TYPES), amount).when(kind.isin(*DEBIT_TYPES), -amount)
    expected = F.when(is_number(amount) & is_number(balance) & is_number(last), last + signed)
    same = F.lit(True)
    for name in columns:
        if name != "entry_id":
            same = same & F.col(name).eqNullSafe(F.col(f"before.{name}"))
    return (
        paired.withColumn("expected", expected)
        .where(F.col("expected").isNull() | (F.abs(balance - F.col("expected")) > 0.005))
        .select(
            "account_id",
            "entry_id",
            F.col("before.entry_id").alias("previous_id"),
            F.round("expected", 2).alias("expected_balance"),
            F.round(balance - F.col("expected"), 2).alias("gap"),
            F.when(F.col("expected").isNull(), "unchecked").when(same, "repeated").otherwise("gap").alias("finding"),
        )
    )


def average_daily_balance(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Mean and lowest closing balance per existing account and month; quiet days keep the last balance.

    Entries are cut down to one closing balance per account and day first, so
    an account has at most as many rows as the books have days.
    """
    day = any_day("date")
    closing = (
        ledger.where(F.col("account_id").isNotNull() & is_number("balance") & (day <= F.lit(LAST_DAY).cast("date")))
        .groupBy("account_id", day.alias("day"))
        .agg(F.max_by("balance", "entry_id").alias("balance"))
    )
    until = F.lead("day").over(Window.partitionBy("account_id").orderBy("day"))
    held = filter_existing(closing, accounts, "account_id").withColumn(
        "until", F.coalesce(F.date_sub(until, 1), F.lit(LAST_DAY).cast("date"))
    )
    monthly = held.withColumn("month", F.explode(_months(F.col("day"), F.col("until"))))
    days = F.datediff(F.least("until", F.last_day("month")), F.greatest("day", "month")) + 1
    return (
        monthly.withColumn("days", days)
        .groupBy("account_id", F.date_format("month", "yyyy-MM").alias("month"))
        .agg(
            F.sum("days").cast("int").alias("days"),
            (F.sum(F.col("balance") * F.col("days")) / F.sum("days")).alias("average_balance"),
            F.min("balance").alias("lowest_balance"),
        )
    )


def loan_payment_match(loans: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per loan and month with an instalment due: what was paid, and the arrears so far.

    A loan without a readable date, duration or instalment gives one row with
    outcome ``unknown``. Repeated loans rows count once.
    """
    terms = loans.where(F.col("loan_id").isNotNull()).groupBy("loan_id").agg(
        F.min(any_day("date")).alias("granted"),
        F.min(F.when(F.col("duration") > 0, F.col("duration"))).alias("duration"),
        F.min(F.when(is_number("payments") & (F.col("payments") > 0), F.col("payments"))).alias("due"),
    )
    known = F.col("granted").isNotNull() & F.col("duration").isNotNull() & F.col("due").isNotNull()
    start = F.trunc("granted", "month")
    end = F.least(F.add_months(start, F.least("duration", F.lit(12_000))), F.lit(LAST_DAY).cast("date"))
    instalments = terms.where(known).select("loan_id", "due", F.explode(_months(F.add_months(start, 1), end)).alias("month"))
    payments = (
        ledger.where("k_symbol = 'LOAN_PAYMENT' and loan_id is not null")
        .groupBy("loan_id", F.trunc(any_day("date"), "month").alias("month"))
        .agg(F.sum(F.when(is_number("amount"), F.col("amount"))).alias("paid"))
    )
    so_far = Window.partitionBy("loan_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    paid, arrears = F.col("paid"), F.col("arrears")
    matched = (
        instalments.join(payments, ["loan_id", "month"], "left")
        .withColumn("paid", F.coalesce("paid", F.lit(0.0)))
        .withColumn("arrears", F.round(F.sum(F.col("due") - paid).over(so_far), 2))
        .withColumn("paid", F.round("paid", 2))
    )
    outcome = F.when((arrears <= 0) | (paid >= F.col("due")), "paid").when(paid <= 0, "missed").otherwise("short")
    unknown = terms.where(~known).select("loan_id", F.lit("unknown").alias("outcome"))
    return matched.select(
        "loan_id", F.date_format("month", "yyyy-MM").alias("month"), "due", "paid", "arrears", outcome.alias("outcome")
    ).unionByName(unknown, allowMissingColumns=True)


def arrears_by_vintage(loans: DataFrame, statuses: DataFrame) -> DataFrame:
    """Share of each quarter's new loans that was ever in arrears, by months since that quarter."""
    end = F.lit(LAST_DAY).cast("date")
    granted = loans.where(F.col("loan_id").isNotNull()).groupBy("loan_id").agg(F.min(any_day("date")).alias("granted"))
    fallen = (
        statuses.where(F.upper(F.trim("status")).isin("B", "D"))
        .groupBy("loan_id")
        .agg(F.min(any_day("date")).alias("fallen"))
    )
    closing = F.year("granted") * 12 + F.quarter("granted") * 3
    per_age = (
        granted.where(F.col("granted") <= end)
        .join(fallen, "loan_id", "left")
        .select(
            F.concat(F.date_format("granted", "yyyy"), F.lit("Q"), F.quarter("granted")).alias("vintage"),
            (month_number(end) - closing).alias("oldest"),
            F.greatest(F.lit(0), month_number(F.col("fallen")) - closing).alias("age"),
            F.col("fallen").isNotNull().alias("late"),
        )
        .groupBy("vintage", "oldest", F.when(F.col("late"), F.col("age")).alias("age"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    vintages = per_age.groupBy("vintage", "oldest").agg(
        F.sum("n").alias("loans"), F.collect_list(F.when(F.col("age").isNotNull(), F.struct("age", "n"))).alias("late")
    )
    ages = vintages.withColumn("age", F.explode(F.sequence(F.lit(0), F.col("oldest"))))
    in_arrears = F.aggregate(
        "late", F.lit(0).cast("long"), lambda total, x: total + F.when(x["age"] <= F.col("age"), x["n"]).otherwise(0)
    )
    return ages.select("vintage", "age", "loans", in_arrears.alias("in_arrears")).withColumn(
        "share", F.col("in_arrears") / F.col("loans")
    )
