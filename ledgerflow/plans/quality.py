"""Data-quality reports: broken references, unenforced not-null columns, repeats.

Loading enforces neither keys nor not-null declarations, so these reports
say how far each table is from what its schema promises. Every report is a
handful of aggregates; the reference checks aggregate child rows per
reference value before joining, so a hot key or a flood of nulls is one row
by the time it reaches the join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.catalog import POSTINGS, TABLES

# Declared relationships: (child table, child column, parent table, parent column).
RELATIONSHIPS: tuple[tuple[str, str, str, str], ...] = (
    ("accounts", "district_id", "districts", "district_id"),
    ("holders", "district_id", "districts", "district_id"),
    ("dispositions", "client_id", "holders", "client_id"),
    ("dispositions", "account_id", "accounts", "account_id"),
    ("loans", "account_id", "accounts", "account_id"),
    ("payment_orders", "account_id", "accounts", "account_id"),
    ("postings", "account_id", "accounts", "account_id"),
    ("cards", "disp_id", "dispositions", "disp_id"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def reference_check(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """One row: child rows, null references and references missing from the parent."""
    refs = child.groupBy(F.col(column).alias("ref")).agg(F.count(F.lit(1)).alias("n"))
    keys = (
        parent.select(F.col(parent_column).alias("ref"))
        .where(F.col("ref").isNotNull())
        .distinct()
        .withColumn("found", F.lit(True))
    )
    joined = refs.join(keys, on="ref", how="left")
    zero = F.lit(0).cast("bigint")
    return joined.agg(
        F.coalesce(F.sum("n"), zero).alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("ref").isNull(), F.col("n"))), zero).alias("null_refs"),
        F.coalesce(
            F.sum(F.when(F.col("ref").isNotNull() & F.col("found").isNull(), F.col("n"))), zero
        ).alias("orphans"),
    )


def integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per declared relationship: child rows, null references and orphans."""
    rows = [
        reference_check(tables[child], column, tables[parent], parent_column).select(
            F.lit(f"{child}.{column}").alias("relation"),
            F.lit(f"{parent}.{parent_column}").alias("parent"),
            "child_rows",
            "null_refs",
            "orphans",
        )
        for child, column, parent, parent_column in RELATIONSHIPS
    ]
    return _union(rows)


def not_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count of every declared not-null column, one scan per table.

    NaN, empty strings and spaces are values, not nulls.
    """
    frames = []
    for name, table in TABLES.items():
        columns = table.not_null
        counts = tables[name].agg(
            *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in columns]
        )
        frames.append(
            counts.unpivot([], columns, "column_name", "nulls").select(
                F.lit(name).alias("table_name"), "column_name", "nulls"
            )
        )
    return _union(frames)


def duplicate_accounts(accounts: DataFrame) -> DataFrame:
    """Account ids on two or more accounts rows, with how many distinct variants they have.

    Grouping by every column treats nulls as equal, so each group is one
    distinct full row; a second grouping by id counts rows and variants.
    """
    variants = (
        accounts.where(F.col("account_id").isNotNull())
        .groupBy(*accounts.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    per_id = variants.groupBy("account_id").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("variants")
    )
    return per_id.where(F.col("rows") >= 2).select(
        "account_id", "rows", "variants", (F.col("variants") > 1).alias("conflicting")
    )


def duplicate_postings(postings: DataFrame) -> DataFrame:
    """Full postings rows received two or more times, with their number of copies.

    Grouping compares nulls as equal and NaN as equal to NaN. Rows are first
    counted by a hash, so tasks hold whole rows only of those that may be repeated.
    """
    # Adding 0 makes -0 and 0 the same, as grouping does.
    values = [F.col(c) + F.lit(0.0) if kind == "double" else F.col(c) for c, kind in postings.dtypes]
    hashed = postings.withColumn("row_hash", F.xxhash64(*values))
    repeated = hashed.groupBy("row_hash").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= 2)
    return (
        hashed.join(repeated, "row_hash", "left_semi")
        .groupBy(*POSTINGS.column_names)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def corrected_postings(postings: DataFrame, arrival: str = "arrival") -> DataFrame:
    """One row per ``trans_id``: the version of the posting received last.

    A correction re-sends a ``trans_id`` with different values; exact
    repeats re-send the same values. Keeping the row with the greatest
    ``arrival`` per ``trans_id`` replaces every corrected posting by its
    latest version and removes repeats. Rows are dealt out by id first: a
    maximum of whole rows needs them sorted, and so they are sorted once, not
    before and after the shuffle.
    """
    row = F.struct(*[F.col(c) for c in POSTINGS.column_names])
    versions = F.struct(F.col(arrival).alias("at"), row.alias("row"))
    latest = postings.repartition("trans_id").groupBy("trans_id").agg(F.max(versions).alias("v"))
    return latest.select("v.row.*")


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each opened table, repeats and null keys included."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n")
            for name, df in tables.items()
        ]
    )


# Reference SQL (DuckDB dialect) over views named after the tables.
INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}.{column}' AS relation, '{parent}.{parent_column}' AS parent,
       count(*) AS child_rows,
       count(*) FILTER (WHERE c.{column} IS NULL) AS null_refs,
       count(*) FILTER (WHERE c.{column} IS NOT NULL AND NOT EXISTS
           (SELECT 1 FROM {parent} p WHERE p.{parent_column} = c.{column})) AS orphans
FROM {child} c"""
    for child, column, parent, parent_column in RELATIONSHIPS
)

NOT_NULL_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{column}' AS column_name, "
    f"count(*) FILTER (WHERE {column} IS NULL) AS nulls FROM {name}"
    for name, table in TABLES.items()
    for column in table.not_null
)

DUPLICATE_ACCOUNTS_SQL = """
WITH v AS (
  SELECT account_id, district_id, frequency, date, count(*) AS copies
  FROM accounts WHERE account_id IS NOT NULL
  GROUP BY account_id, district_id, frequency, date
)
SELECT account_id, sum(copies) AS rows, count(*) AS variants, count(*) > 1 AS conflicting
FROM v GROUP BY account_id HAVING sum(copies) >= 2
"""

DUPLICATE_POSTINGS_SQL = """
SELECT trans_id, account_id, date, type, operation, amount, balance, k_symbol, branch, bank, account,
       count(*) AS copies
FROM postings
GROUP BY trans_id, account_id, date, type, operation, amount, balance, k_symbol, branch, bank, account
HAVING count(*) >= 2
"""

LOAD_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS name, count(*) AS n FROM {name}" for name in TABLES
)
