"""Stored monthly totals per account, kept current as postings are delivered.

A delivery is first cut down to its own totals, which are stored beside those of
earlier deliveries. The months it touches are then summed anew from these small
tables and replaced whole; postings of earlier deliveries are not read again, and
the files of all other months stay as they are. Repeating a delivery, after a
failure for example, gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.columns import iso_month
from ledgerflow.operators.relational import filter_existing

_TOTALS = "account_id long, postings long, amount_total double, delivery int, month string"


def account_months(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Number and total amount of postings per existing account and month, the null month included."""
    months = postings.groupBy("account_id", iso_month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("postings"), F.sum("amount").alias("amount_total")
    )
    return filter_existing(months, accounts, "account_id")


def _write_months(totals: DataFrame, path: str, replaced: str) -> None:
    # Spark sizes the files: small months get one, large ones several.
    writer = totals.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", replaced)
    writer.partitionBy("month").parquet(path)


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """The stored totals: ``month``, ``account_id``, ``postings``, ``amount_total`` and the ``delivery`` that last changed the month."""
    return spark.read.schema(_TOTALS).parquet(f"{path}/totals").select("month", "account_id", "postings", "amount_total", "delivery")


def take_delivery(postings: DataFrame, accounts: DataFrame, path: str, delivery: int) -> None:
    """Add a delivery of postings to the totals under ``path``; deliveries are numbered from 1 up."""
    spark = postings.sparkSession
    _write_months(account_months(postings, accounts), f"{path}/deliveries/delivery={delivery}", "static")
    received = spark.read.schema(_TOTALS).option("basePath", f"{path}/deliveries").parquet(f"{path}/deliveries/delivery=*")
    # At most as many values as there are months.
    touched = [row["month"] for row in received.where(F.col("delivery") == delivery).select("month").distinct().collect()]
    in_touched = F.col("month").isin([month for month in touched if month is not None])
    if None in touched:
        in_touched = F.col("month").isNull() | in_touched
    totals = received.where(in_touched).groupBy("month", "account_id").agg(
        F.sum("postings").alias("postings"), F.sum("amount_total").alias("amount_total"), F.lit(delivery).alias("delivery")
    )
    _write_months(totals, f"{path}/totals", "dynamic")
