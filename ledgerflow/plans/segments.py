"""Segments of accounts that behave alike, by number, size and direction of their transactions."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import fixed_type
from ledgerflow.operators.relational import filter_existing
from ledgerflow.session import checkpoint_root


def account_segments(postings: DataFrame, accounts: DataFrame, segments: int = 5) -> DataFrame:
    """Each existing account's transaction figures and its segment, from 0 up.

    Postings without a usable amount do not count. Postings are reduced to one
    row per account before the clustering, which makes many passes over them.
    """
    credit = F.coalesce(fixed_type("type") == "PRIJEM", F.lit(False)).cast("double")
    figures = filter_existing(
        postings.where("account_id is not null and amount is not null and not isnan(amount)")
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("postings"),
            F.avg(F.abs("amount")).alias("average_amount"),
            F.avg(credit).alias("credit_share"),
        ),
        accounts,
        "account_id",
    )
    checkpoint_root(postings.sparkSession)
    figures = figures.withColumns(
        {"log_postings": F.log("postings"), "log_amount": F.log1p("average_amount")}
    ).checkpoint()
    columns = ["account_id", "postings", "average_amount", "credit_share"]
    if figures.isEmpty():
        return figures.select(*columns, F.lit(0).alias("segment"))
    steps = [
        VectorAssembler(inputCols=["log_postings", "log_amount", "credit_share"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=segments, maxIter=100, tol=1e-6, seed=1, predictionCol="segment"),
    ]
    return Pipeline(stages=steps).fit(figures).transform(figures).select(*columns, "segment")
