"""Arrears model: which loans end or run in arrears (status B or D).

Features are built per loan from the account (statement-fee schedule), the
account's home district (population, urbanisation, salary, unemployment,
entrepreneurs, crime), the account's owners (count, gender, birth year) and
its transaction history before the loan was granted (counts, mean amount
and balance, lowest balance, negative-balance postings, credit and debit
totals), so nothing that happened after the loan leaks into its features.
The history is first aggregated per (account, calendar month), a partial
aggregate that collapses a hot account inside each task, and each loan then
gathers the months before its own: at most one row per month of history per
loan, never one per posting. The other features are per-account aggregates
joined on ``account_id``, so the model input has one row per loan.

The label is the status trimmed and upper-cased: B or D is arrears, A or C
is not, anything else (null, X) is unlabelled; unlabelled loans are scored
but not trained on. By default the model learns from every labelled loan;
for evaluation a share of loans can be held out, chosen by a hash of
``loan_id`` so the split is the same on every run and on every retry of a
lost task. The classifier is MLlib's logistic regression, trained with
distributed L-BFGS over the feature rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import (
    CREDIT_TYPES,
    DEBIT_TYPES,
    fixed_type,
    is_iso_day,
    iso_month,
    sum_where,
)
from ledgerflow.session import checkpoint_root

ARREARS = ("B", "D")
SETTLED = ("A", "C")

DISTRICT_FIGURES = ["A4", "A10", "A11", "A12", "A13", "A14", "A15", "A16"]
NUMERIC_FEATURES = [
    "amount", "duration", "payments",
    "weekly_fee", "turnover_fee",
    *[f"district_{c}" for c in DISTRICT_FIGURES],
    "owners", "female_owner", "owner_birth_year",
    "postings", "mean_amount", "mean_balance", "min_balance", "negative_postings",
    "credits", "debits",
]


def _number(column: str) -> F.Column:
    """A double feature with NaN turned into null."""
    value = F.col(column).cast("double")
    return F.when(F.isnan(value), F.lit(None)).otherwise(value)


def loan_features(
    loans: DataFrame,
    accounts: DataFrame,
    districts: DataFrame,
    postings: DataFrame,
    dispositions: DataFrame,
    holders: DataFrame,
    holdout_percent: int = 0,
) -> DataFrame:
    """One row per loans row: ids, status, label, hold-out flag and the numeric features."""
    frequency = F.upper(F.trim(F.col("frequency")))
    homes = accounts.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.min("district_id").alias("district_id"),
        F.max((frequency == "WEEKLY_FEE").cast("int")).alias("weekly_fee"),
        F.max((frequency == "FEE_ON_TURNOVER").cast("int")).alias("turnover_fee"),
    )
    figures = districts.select(
        "district_id", *[F.col(c).cast("double").alias(f"district_{c}") for c in DISTRICT_FIGURES]
    )
    birth_year = F.when(is_iso_day("birth_date"), F.substring("birth_date", 1, 4).cast("int"))
    people = holders.select(
        "client_id",
        (F.upper(F.trim(F.col("gender"))) == "F").cast("int").alias("female"),
        birth_year.alias("birth_year"),
    )
    owners = (
        dispositions.where(F.upper(F.trim(F.col("type"))) == "OWNER")
        .select("account_id", "client_id")
        .distinct()
        .join(people, "client_id", "left")
        .groupBy("account_id")
        .agg(
            F.countDistinct("client_id").alias("owners"),
            F.max("female").alias("female_owner"),
            F.min("birth_year").alias("owner_birth_year"),
        )
    )
    t = F.upper(F.trim(fixed_type("type")))
    amount, balance = _number("amount"), _number("balance")
    monthly = (
        postings.where(F.col("account_id").isNotNull() & is_iso_day("date"))
        .groupBy("account_id", iso_month("date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("m_postings"),
            F.count(amount).alias("m_amounts"),
            F.sum(amount).alias("m_amount"),
            F.count(balance).alias("m_balances"),
            F.sum(balance).alias("m_balance"),
            F.min(balance).alias("m_min_balance"),
            F.count(F.when(F.col("balance") < 0, F.lit(1))).alias("m_negative"),
            sum_where(t.isin(*CREDIT_TYPES), amount).alias("m_credits"),
            sum_where(t.isin(*DEBIT_TYPES), amount).alias("m_debits"),
        )
    )
    granted = loans.select("loan_id", "account_id", iso_month("date").alias("loan_month")).distinct()
    before = granted.join(
        monthly,
        (granted["account_id"] == monthly["account_id"]) & (monthly["month"] < granted["loan_month"]),
        "inner",
    )
    history = before.groupBy(granted["loan_id"], granted["account_id"], granted["loan_month"]).agg(
        F.sum("m_postings").alias("postings"),
        (F.sum("m_amount") / F.sum("m_amounts")).alias("mean_amount"),
        (F.sum("m_balance") / F.sum("m_balances")).alias("mean_balance"),
        F.min("m_min_balance").alias("min_balance"),
        F.sum("m_negative").alias("negative_postings"),
        F.sum("m_credits").alias("credits"),
        F.sum("m_debits").alias("debits"),
    )
    status = F.upper(F.trim(F.col("status")))
    label = F.when(status.isin(*ARREARS), F.lit(1.0)).when(status.isin(*SETTLED), F.lit(0.0))
    # With a second column in their partitioning, the per-account tables are
    # shuffled anew for each join, and Spark can split the hot account's loans.
    joined = (
        loans.select(
            "loan_id",
            "account_id",
            iso_month("date").alias("loan_month"),
            "status",
            "amount",
            "duration",
            "payments",
        )
        .join(homes.repartition("account_id", "district_id"), "account_id", "left")
        .join(figures, "district_id", "left")
        .join(owners.repartition("account_id", "owners"), "account_id", "left")
        .join(history, ["loan_id", "account_id", "loan_month"], "left")
    )
    # Missing values (no account, no district figures, no postings) become
    # 0 with an indicator column, so the model sees absence explicitly.
    return joined.select(
        "loan_id",
        "account_id",
        "status",
        label.alias("label"),
        (F.abs(F.xxhash64("loan_id")) % 100 < F.lit(holdout_percent)).alias("held_out"),
        *[F.coalesce(_number(c), F.lit(0.0)).alias(c) for c in NUMERIC_FEATURES],
        *[_number(c).isNull().cast("double").alias(f"{c}_missing") for c in NUMERIC_FEATURES],
    )


def arrears_pipeline() -> Pipeline:
    inputs = NUMERIC_FEATURES + [f"{c}_missing" for c in NUMERIC_FEATURES]
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(
                labelCol="label", featuresCol="features", weightCol="weight", maxIter=50, regParam=0.01
            ),
        ]
    )


def train_arrears_model(features: DataFrame) -> PipelineModel:
    """Fit on the labelled, non-held-out loans, weighting both classes equally.

    Arrears are the minority class; each row is weighted by the inverse of
    its class's share, so the decision threshold of 0.5 separates the
    classes instead of predicting "settled" for everyone.
    """
    training = features.where(F.col("label").isNotNull() & ~F.col("held_out"))
    share = training.agg(F.avg("label")).first()[0] or 0.0
    if 0.0 < share < 1.0:
        weight = F.when(F.col("label") == 1.0, F.lit(0.5 / share)).otherwise(F.lit(0.5 / (1.0 - share)))
    else:
        weight = F.lit(1.0)
    return arrears_pipeline().fit(training.withColumn("weight", weight))


def score_loans(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Every loan with its arrears probability and predicted class."""
    scored = model.transform(features)
    return scored.select(
        "loan_id",
        "account_id",
        "status",
        F.col("label").cast("int").alias("label"),
        "held_out",
        vector_to_array("probability").getItem(1).alias("score"),
        F.col("prediction").cast("int").alias("predicted"),
    )


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve on labelled held-out loans (nan without both classes)."""
    rows = scored.where(F.col("held_out") & F.col("label").isNotNull()).select(
        F.col("label").cast("double").alias("label"), F.col("score").alias("rawPrediction")
    )
    classes = rows.agg(F.countDistinct("label")).first()[0]
    if classes < 2:
        return float("nan")
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(rows)


def loan_status_model(
    loans: DataFrame,
    accounts: DataFrame,
    districts: DataFrame,
    postings: DataFrame,
    dispositions: DataFrame,
    holders: DataFrame,
    holdout_percent: int = 0,
) -> DataFrame:
    """Train on the labelled loans (less any held-out share) and score every loan.

    The feature table is checkpointed to the session's shared checkpoint
    folder before training: the optimizer makes many passes over it, and a
    lost executor then re-reads feature files instead of recomputing the
    postings aggregates behind them.
    """
    checkpoint_root(loans.sparkSession)
    features = loan_features(
        loans, accounts, districts, postings, dispositions, holders, holdout_percent
    ).checkpoint()
    model = train_arrears_model(features)
    return score_loans(model, features)
