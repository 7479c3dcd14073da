"""Postings that are far larger than what their account usually moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import ANY_DAY_SQL, any_day
from ledgerflow.operators.relational import filter_existing

# Days before a posting's own day that tell what is usual, and the fewest postings they must hold.
USUAL_DAYS = 90
FEWEST_EARLIER = 20
# Standard deviations of the logarithms above which an amount is unusual.
UNUSUAL_SCORE = 3.0


def unusual_postings(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Postings of existing accounts whose amount stands out from the account's previous 90 days.

    Amounts are compared by their logarithms; rows without a readable day or a
    finite amount above 0 are left out. Only earlier days count, so what
    arrives later for the same or a later day never changes a finding.

    Postings are first reduced to one row per account and day, so the window holds at
    most one row per calendar day, however busy the account. The largest amount
    of a day shows whether it has any finding; only such days are joined to postings again.
    """
    used = postings.select(
        "account_id", "trans_id", any_day("date").alias("day"), "amount", F.when(F.col("amount") > 0, F.ln("amount")).alias("size")
    ).where(F.col("account_id").isNotNull() & F.col("day").isNotNull() & (F.col("size") < float("inf")))
    days = used.groupBy("account_id", "day").agg(
        F.count("size").alias("n"),
        F.avg("size").alias("mean"),
        F.var_pop("size").alias("variance"),
        F.min("amount").alias("low"),
        F.max("amount").alias("high"),
        F.max("size").alias("largest"),
    )
    before = Window.partitionBy("account_id").orderBy(F.unix_date("day")).rangeBetween(-USUAL_DAYS, -1)

    # Squares are summed around the common mean: around 0, near-equal amounts would lose their digits.
    spread = F.aggregate(
        "earlier_days",
        F.lit(0.0),
        lambda so_far, day: so_far + day["n"] * (day["variance"] + F.pow(day["mean"] - F.col("usual"), F.lit(2.0))),
    )
    limits = (
        days.withColumn("earlier", F.sum("n").over(before))
        .withColumn("varied", F.min("low").over(before) < F.max("high").over(before))
        # A sum of its own: within the spread below, it would be added up again for every single day.
        .withColumn("sizes", F.sum(F.col("n") * F.col("mean")).over(before))
        .withColumn("earlier_days", F.collect_list(F.struct("n", "mean", "variance")).over(before))
        .where((F.col("earlier") >= FEWEST_EARLIER) & F.col("varied"))
        .withColumn("usual", F.try_divide("sizes", "earlier"))
        .withColumn("deviation", F.sqrt(F.try_divide(spread, F.col("earlier") - 1)))
        .where(F.col("largest") - F.col("usual") > UNUSUAL_SCORE * F.col("deviation"))
        .select("account_id", "day", "earlier", "usual", "deviation")
    )
    score = F.try_divide(F.col("size") - F.col("usual"), F.col("deviation"))
    return (
        used.join(filter_existing(limits, accounts, "account_id"), ["account_id", "day"])
        .withColumn("score", score)
        .where(F.col("score") > UNUSUAL_SCORE)
        .select(
            "account_id",
            "trans_id",
            F.date_format("day", "yyyy-MM-dd").alias("day"),
            "amount",
            "earlier",
            F.exp("usual").alias("usual_amount"),
            "score",
        )
    )


# The same in SQL (DuckDB dialect), over every single posting.
UNUSUAL_POSTINGS_SQL = f"""
WITH used AS (
    SELECT account_id, trans_id, {ANY_DAY_SQL.format("date")} AS day, amount
    FROM postings
    WHERE account_id IN (SELECT account_id FROM accounts) AND amount > 0 AND isfinite(amount)
), compared AS (
    SELECT *, count(*) OVER earlier AS earlier, avg(ln(amount)) OVER earlier AS usual,
           stddev_samp(ln(amount)) OVER earlier AS deviation,
           min(amount) OVER earlier < max(amount) OVER earlier AS varied
    FROM used WHERE day IS NOT NULL
    WINDOW earlier AS (PARTITION BY account_id ORDER BY day
                       RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT account_id, trans_id, strftime(day, '%Y-%m-%d') AS day, amount, earlier,
       exp(usual) AS usual_amount, (ln(amount) - usual) / deviation AS score
FROM compared
WHERE earlier >= 20 AND varied AND (ln(amount) - usual) / deviation > 3
"""
