"""Loans through time: the status on a given day, and how long loans stay free of arrears."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import ANY_DAY_SQL, any_day
from ledgerflow.plans.books import LAST_DAY, month_number

ARREARS = ("B", "D")


def status_changes(statuses: DataFrame) -> DataFrame:
    """One row per loan: ``loan_id`` and ``changes``, the days from which a status held, in no order.

    Statuses are in upper case without outer spaces. Rows without a readable
    day or a status are left out; repeated rows count once.
    """
    change = F.struct(any_day("date").alias("day"), F.upper(F.trim("status")).alias("status"))
    known = statuses.where(F.col("loan_id").isNotNull()).select("loan_id", change.alias("change"))
    known = known.where("change.day is not null and change.status is not null")
    return known.groupBy("loan_id").agg(F.collect_set("change").alias("changes"))


def latest_change(changes: Column, day: Column) -> Column:
    """The last change on or before ``day``; of one day's, the alphabetically last status."""
    return F.array_max(F.filter(changes, lambda change: change["day"] <= day))


def entry_loan_status(ledger: DataFrame, statuses: DataFrame) -> DataFrame:
    """Each loan payment in the ledger with the status its loan had that day, and since when.

    A loan has few changes of status, so they travel as one row per loan and
    each payment picks its own: no pairs of payments and changes are formed.
    ``status`` and ``since`` are null before the first change, for an unknown loan, and
    for a payment without a loan or a readable day.
    """
    payments = ledger.where("k_symbol = 'LOAN_PAYMENT'").select(
        "entry_id", "loan_id", any_day("date").alias("own_day"), "amount"
    )
    # Dealt out by both columns, the changes are shuffled again for the join, and Spark can split a loan with many payments.
    changes = status_changes(statuses).repartition("loan_id", "changes")
    placed = payments.where(F.col("loan_id").isNotNull()).join(changes, "loan_id", "left")
    placed = placed.withColumn("found", latest_change(F.col("changes"), F.col("own_day"))).drop("changes")
    # Payments without a loan have no partner and are not shuffled.
    stray = payments.where(F.col("loan_id").isNull())
    return placed.unionByName(stray, allowMissingColumns=True).select(
        "entry_id",
        "loan_id",
        F.date_format("own_day", "yyyy-MM-dd").alias("day"),
        "amount",
        F.col("found.status").alias("status"),
        F.date_format("found.day", "yyyy-MM-dd").alias("since"),
    )


def arrears_survival(loans: DataFrame, statuses: DataFrame) -> DataFrame:
    """Share of loans still free of arrears, by months since they were granted.

    Loans still running count for as long as they were observed: until they
    fell into arrears, finished, or the books end. Loans granted later or on no readable day
    are left out.
    """
    end, day, status = F.lit(LAST_DAY).cast("date"), any_day("date"), F.upper(F.trim("status"))
    granted = loans.groupBy("loan_id").agg(F.min(day).alias("granted")).where(F.col("granted") <= end)
    ends = statuses.groupBy("loan_id").agg(
        F.min(F.when(status.isin(*ARREARS), day)).alias("fallen"), F.min(F.when(status == "A", day)).alias("finished")
    )
    last = F.least("fallen", "finished", end)
    age = F.greatest(F.lit(0), month_number(last) - month_number(F.col("granted"))).cast("int")
    per_age = (
        granted.join(ends, "loan_id", "left")
        .groupBy(age.alias("age"))
        .agg(F.count(F.lit(1)).alias("loans"), F.count(F.when(F.col("fallen") == last, 1)).alias("fell"))
    )
    # One row per month of age from here on.
    ages = per_age.groupBy().agg(F.max("age").alias("oldest")).where("oldest is not null")
    ages = ages.select(F.explode(F.sequence(F.lit(0), F.col("oldest"))).alias("age"))
    older = Window.orderBy(F.desc("age")).rowsBetween(Window.unboundedPreceding, 0)
    younger = Window.orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    filled = ages.join(per_age, "age", "left").fillna(0, ["loans", "fell"])
    return filled.withColumn("at_risk", F.sum("loans").over(older)).select(
        "age", "at_risk", "fell", F.product(1 - F.col("fell") / F.col("at_risk")).over(younger).alias("surviving")
    )


# Reference SQL (DuckDB dialect) over views named after the tables.
_CHANGES_SQL = f"""
SELECT loan_id, {ANY_DAY_SQL.format("date")} AS day, upper(trim(status, ' ')) AS status
FROM loan_statuses
"""

ENTRY_LOAN_STATUS_SQL = f"""
WITH changes AS ({_CHANGES_SQL}),
periods AS (
    SELECT loan_id, day AS since, max(status) AS status, lead(day) OVER (PARTITION BY loan_id ORDER BY day) AS until
    FROM changes WHERE day IS NOT NULL AND status IS NOT NULL GROUP BY loan_id, day
),
payments AS (
    SELECT entry_id, loan_id, {ANY_DAY_SQL.format("date")} AS day, amount FROM ledger WHERE k_symbol = 'LOAN_PAYMENT'
)
SELECT entry_id, p.loan_id, strftime(p.day, '%Y-%m-%d') AS day, amount, status, strftime(since, '%Y-%m-%d') AS since
FROM payments p
LEFT JOIN periods s ON p.loan_id = s.loan_id AND p.day >= since AND (until IS NULL OR p.day < until)
"""

ARREARS_SURVIVAL_SQL = f"""
WITH changes AS ({_CHANGES_SQL}),
granted AS (SELECT loan_id, min({ANY_DAY_SQL.format("date")}) AS day FROM loans GROUP BY loan_id),
ends AS (
    SELECT g.loan_id, g.day,
           (SELECT min(c.day) FROM changes c WHERE c.loan_id = g.loan_id AND c.status IN ('B', 'D')) AS fallen,
           (SELECT min(c.day) FROM changes c WHERE c.loan_id = g.loan_id AND c.status = 'A') AS finished
    FROM granted g WHERE g.day <= DATE '{LAST_DAY}'
),
observed AS (
    SELECT greatest(0, date_diff('month', day, least(fallen, finished, DATE '{LAST_DAY}'))) AS age,
           coalesce(fallen <= least(finished, DATE '{LAST_DAY}'), false) AS fell
    FROM ends
),
ages AS (SELECT unnest(range(0, (SELECT max(age) + 1 FROM observed))) AS age),
risks AS (
    SELECT a.age, count(*) FILTER (o.age >= a.age) AS at_risk, count(*) FILTER (o.age = a.age AND o.fell) AS fell
    FROM ages a, observed o GROUP BY a.age
)
SELECT age::INTEGER AS age, at_risk, fell, product(1 - fell / at_risk) OVER (ORDER BY age) AS surviving FROM risks
"""
