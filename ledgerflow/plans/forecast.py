"""Forecast of which running loans fall into arrears within a year.

The model learns from the past: at several earlier month ends it looks at the
loans that were running then, describes each by what was known on that day,
and notes whether it fell into arrears in the year after. All those years end by the
cut-off, so nothing later enters a score. The same description of the loans that
run at the cut-off then gives their scores.

A loan's changes of status, its monthly payments and its account's monthly
balances are small lists, bounded by the calendar. They are joined to the loan once,
and every snapshot picks the months it may see.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import any_day, is_number
from ledgerflow.plans.books import month_number
from ledgerflow.plans.loan_history import ARREARS, latest_change, status_changes
from ledgerflow.session import checkpoint_root

CUTOFF = "1997-12-31"
# Snapshots to learn from, and the months between them; the latest lies a year before the cut-off.
SNAPSHOTS, STEP = 8, 6
_LIMIT = 12.0


def _loans_over_time(loans: DataFrame, statuses: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per loan: its dated terms, changes of status, payments by month, and its account's balances by month."""
    term = F.struct(
        any_day("date").alias("day"),
        "account_id",
        *(F.when(is_number(F.col(name).cast("double")) & (F.col(name) > 0), F.col(name).cast("double")).alias(name) for name in ("duration", "payments")),
    )
    terms = loans.groupBy("loan_id").agg(F.min(F.when(any_day("date").isNotNull(), term)).alias("terms"))
    dated = ledger.withColumn("month", month_number(any_day("date"))).where(F.col("month").isNotNull())
    amount = F.when(is_number("amount"), F.col("amount"))
    paid = dated.where("k_symbol = 'LOAN_PAYMENT' and loan_id is not null").groupBy("loan_id", "month").agg(F.sum(amount).alias("paid"))
    paid = paid.groupBy("loan_id").agg(F.collect_list(F.struct("month", F.coalesce("paid", F.lit(0.0)).alias("paid"))).alias("paid"))
    balances = (
        dated.where(F.col("account_id").isNotNull() & is_number("balance"))
        .groupBy("account_id", "month")
        .agg(F.max_by("balance", "entry_id").alias("last"), F.min("balance").alias("least"))
        .groupBy("account_id")
        .agg(F.collect_list(F.struct("month", "last", "least")).alias("balances"))
    )
    return (
        terms.join(status_changes(statuses), "loan_id", "left")
        .join(paid, "loan_id", "left")
        .withColumn("account_id", F.col("terms.account_id"))
        # Dealt out by both columns, so that Spark can split an account with many loans.
        .join(balances.repartition("account_id", "balances"), "account_id", "left")
    )


def _features(day: Column) -> dict[str, Column]:
    """What is known of a running loan on a month's last day. Months after it are never looked at."""
    now, terms = month_number(day), F.when(F.col("terms.day") <= day, F.col("terms"))
    age, due = now - month_number(terms["day"]), terms["payments"]

    def recent(column: str, months: int) -> Column:
        return F.filter(column, lambda x: (x["month"] <= now) & (x["month"] > now - months))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda done, x: done + x["paid"])

    def paid(months: int) -> Column:
        """Instalments paid in the last months, less those due."""
        return F.coalesce(total(recent("paid", months)), F.lit(0.0)) / due - F.least(age, F.lit(months))

    late = F.filter("changes", lambda x: (x["day"] <= day) & x["status"].isin(*ARREARS))
    last = F.array_max(F.filter("balances", lambda x: x["month"] <= now))
    least = F.array_min(F.transform(recent("balances", 6), lambda x: x["least"]))
    short = F.filter(recent("paid", 12), lambda x: x["paid"] < 0.99 * due)
    return {
        "known": terms.isNotNull().cast("int"),
        "age": age / 12,
        "left": (terms["duration"] - age) / 12,
        "ending": (terms["duration"] - age < 12).cast("int"),
        "instalment": F.log1p(due),
        "paid_1": paid(1),
        "paid_3": paid(3),
        "paid_12": paid(12),
        "paid_ever": paid(1200),
        "short": F.size(short),
        "late": F.size(late),
        "lately": F.exp(-F.months_between(day, F.array_max(late)["day"]) / 6),
        "balance": last["last"] / due,
        "least_balance": least / due,
        # An account is known from the loan's terms, so it tells nothing before their day.
        "overdrawn": (terms.isNotNull() & (least < 0)).cast("int"),
    }


def _snapshot(history: DataFrame, day: Column) -> DataFrame:
    """Loans running on ``day``, their features, and whether they fell into arrears in the year after."""
    fell = F.exists("changes", lambda x: x["status"].isin(*ARREARS) & (x["day"] > day) & (x["day"] <= F.add_months(day, 12)))
    # Unknown values count as 0, before least() passes over nulls; extreme ones, such as those of miskeyed instalments, are cut off.
    known = {name: F.coalesce(F.nanvl(value.cast("double"), F.lit(0.0)), F.lit(0.0)) for name, value in _features(day).items()}
    bounded = {name: F.greatest(F.least(value, F.lit(_LIMIT)), F.lit(-_LIMIT)) for name, value in known.items()}
    running = history.where(latest_change(F.col("changes"), day)["status"] == "C")
    return running.select("loan_id", fell.cast("double").alias("fell"), *(value.alias(name) for name, value in bounded.items()))


def arrears_forecast(loans: DataFrame, statuses: DataFrame, ledger: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """``loan_id``, ``score`` and ``fell_into_arrears`` for every loan running at the cut-off, the last day of a month.

    ``score`` is the likelihood of arrears in the year after, from 0 to 1,
    learnt from earlier years. If those saw no loans, or all fared alike, all
    scores are equal.
    """
    checkpoint_root(loans.sparkSession)
    history = _loans_over_time(loans, statuses, ledger).checkpoint()
    end = F.lit(cutoff).cast("date")
    months = F.sequence(F.lit(12), F.lit(12 + STEP * (SNAPSHOTS - 1)), F.lit(STEP))
    dated = history.withColumn("snapshot", F.explode(F.transform(months, lambda back: F.last_day(F.add_months(end, -back)))))
    past = _snapshot(dated, F.col("snapshot")).checkpoint()
    now = _snapshot(history, end)
    share = past.agg(F.avg("fell")).first()[0]
    if share in (None, 0.0, 1.0):
        scored = now.withColumn("score", F.lit(share or 0.0))
    else:
        names = list(_features(end))
        steps = [
            VectorAssembler(inputCols=names, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(labelCol="fell", featuresCol="features", maxIter=50, regParam=0.01),
        ]
        scored = Pipeline(stages=steps).fit(past).transform(now)
        # Sums over many tasks differ in their last digits from run to run.
        scored = scored.withColumn("score", F.round(vector_to_array("probability")[1], 6))
    return scored.select("loan_id", "score", (F.col("fell") == 1).alias("fell_into_arrears"))


def ranking_quality(scored: DataFrame) -> float:
    """Share of pairs of a loan that fell and one that did not in which the first scores higher, ties counting half.

    nan unless there are loans of both kinds.
    """
    rows = scored.select(F.col("fell_into_arrears").cast("double").alias("label"), F.col("score").alias("rawPrediction"))
    if rows.agg(F.countDistinct("label")).first()[0] < 2:
        return float("nan")
    return BinaryClassificationEvaluator(numBins=0).evaluate(rows)
