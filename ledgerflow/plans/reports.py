"""Loan, order, card and holder reports by district.

The central report is ``avg_loan_by_district``: each loan is paired with its
account's district through a left lookup that keeps orphan loans (they form
the null district) and does not deduplicate accounts, then amounts are
averaged per district and sorted with the null district first.

Scale: loans and accounts both grow with the data. The means never form
the (loan, accounts row) pairs one by one: accounts rows are first counted
per (account, district), a partial aggregate that collapses an account id
copied over many rows before any shuffle, and each loan then adds that copy
count to its district once. The arithmetic is that of averaging the pairs.
The loan side joins as it is; an account holding a large share of the loans
is split across tasks by adaptive skew handling when the join is a
sort-merge join, and needs nothing when the counted accounts are broadcast.
Outputs are one row per district value: tiny and bounded by the district
list, which is what makes the global sort and the single-partition rank
window cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import count_where, is_number
from ledgerflow.operators.relational import lookup

# Rank accuracy of the approximate quantiles: the returned element's rank is
# within n / QUANTILE_ACCURACY of the exact one.
QUANTILE_ACCURACY = 10_000


def pair_with_district(facts: DataFrame, accounts: DataFrame, columns: list[str]) -> DataFrame:
    """Facts keyed by ``account_id`` with the district of every matching accounts row.

    A fact whose account is null or unknown is kept once with a null
    district; an account present in k accounts rows pairs k times.
    """
    return lookup(facts.select("account_id", *columns), accounts, "account_id", ["district_id"])


def account_homes(accounts: DataFrame) -> DataFrame:
    """Accounts rows counted per (account, district): ``account_id, district_id, copies``.

    A partial aggregate, so an account id copied over many rows is one row
    per task before the shuffle.
    """
    return (
        accounts.where(F.col("account_id").isNotNull())
        .groupBy("account_id", "district_id")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def district_totals(
    facts: DataFrame,
    accounts: DataFrame | None,
    value: str,
    keys: tuple[str, ...] = (),
    homes: DataFrame | None = None,
) -> DataFrame:
    """Per (district, *keys): paired rows, non-null values and their sum.

    Pairing follows ``pair_with_district`` (every accounts row of the
    account counts; null or unknown accounts form the null district), but
    the pairs are never formed one by one: accounts rows are first counted
    per (account, district) (``account_homes``, or ``homes`` when already
    computed), and each fact adds that count to its district once. Sums keep
    NaN, and are null when no non-null value contributes.
    """
    counted = homes if homes is not None else account_homes(accounts)
    paired = facts.select("account_id", value, *keys).join(counted, on="account_id", how="left")
    copies = F.coalesce(F.col("copies"), F.lit(1))
    return paired.groupBy("district_id", *keys).agg(
        F.sum(copies).alias("rows"),
        F.sum(F.when(F.col(value).isNotNull(), copies)).alias("values"),
        F.sum(F.col(value) * copies).alias("total"),
    )


def mean_of(totals: DataFrame) -> F.Column:
    """The mean from ``district_totals`` columns: null when no value counted."""
    return F.when(F.col("values") > 0, F.col("total") / F.col("values"))


def loan_district_means(loans: DataFrame, accounts: DataFrame) -> DataFrame:
    """Unsorted mean loan amount per account district (null district included)."""
    totals = district_totals(loans, accounts, "amount")
    return totals.select("district_id", mean_of(totals).alias("average_amount"))


def avg_loan_by_district(loans: DataFrame, accounts: DataFrame) -> DataFrame:
    """Mean loan amount per account district, ordered by district, null first."""
    return loan_district_means(loans, accounts).orderBy(F.col("district_id").asc_nulls_first())


def avg_loan_by_district_named(loans: DataFrame, accounts: DataFrame, districts: DataFrame) -> DataFrame:
    """The district report with the district name (A2) and region (A3) attached."""
    names = districts.select(
        "district_id", F.col("A2").alias("district_name"), F.col("A3").alias("region")
    )
    named = loan_district_means(loans, accounts).join(names, on="district_id", how="left")
    return named.select("district_id", "district_name", "region", "average_amount").orderBy(
        F.col("district_id").asc_nulls_first()
    )


def avg_loan_by_district_status(loans: DataFrame, accounts: DataFrame) -> DataFrame:
    """Loan count and mean amount per (district, exact status)."""
    totals = district_totals(loans, accounts, "amount", ("status",))
    return totals.select(
        "district_id", "status", F.col("rows").alias("loans"), mean_of(totals).alias("average_amount")
    )


def avg_loan_by_region(loans: DataFrame, accounts: DataFrame, districts: DataFrame) -> DataFrame:
    """Loan count and mean amount per region (A3) of the account's district."""
    totals = district_totals(loans, accounts, "amount")
    regions = districts.select("district_id", F.col("A3").alias("region"))
    by_region = (
        totals.join(regions, on="district_id", how="left")
        .groupBy("region")
        .agg(F.sum("rows").alias("rows"), F.sum("values").alias("values"), F.sum("total").alias("total"))
    )
    return by_region.select(
        "region", F.col("rows").alias("loans"), mean_of(by_region).alias("average_amount")
    )


def avg_order_by_district(payment_orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Standing-order count and mean amount per payer-account district."""
    totals = district_totals(payment_orders, accounts, "amount")
    return totals.select(
        "district_id", F.col("rows").alias("orders"), mean_of(totals).alias("average_amount")
    ).orderBy(F.col("district_id").asc_nulls_first())


def district_loan_rank(loans: DataFrame, accounts: DataFrame) -> DataFrame:
    """Districts ranked by mean loan amount, highest first; ties share a rank.

    The window has no partition key, so it runs in one task; its input is
    one row per district, which the district list bounds.
    """
    means = loan_district_means(loans, accounts).where(
        F.col("district_id").isNotNull() & is_number("average_amount")
    )
    order = Window.orderBy(F.col("average_amount").desc())
    return means.select("district_id", "average_amount", F.rank().over(order).alias("rank"))


def approx_loan_quantiles_by_district(
    loans: DataFrame, accounts: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median and 90th percentile of loan amount per account district.

    ``percentile_approx`` keeps a fixed-size summary per group and merges
    summaries across tasks, so no group is ever gathered in one place.
    Null and NaN amounts are left out; ``loans`` is the exact number kept.
    """
    pairs = pair_with_district(loans, accounts, ["amount"])
    valid = is_number("amount")
    quantiles = F.percentile_approx(F.when(valid, F.col("amount")), [0.5, 0.9], accuracy)
    return pairs.groupBy("district_id").agg(
        count_where(valid).alias("loans"), quantiles.alias("q")
    ).select(
        "district_id",
        "loans",
        F.col("q").getItem(0).alias("median"),
        F.col("q").getItem(1).alias("p90"),
    )


def accounts_per_district(accounts: DataFrame) -> DataFrame:
    """Distinct non-null account ids per stored district value (null included)."""
    return accounts.groupBy("district_id").agg(F.countDistinct("account_id").alias("accounts"))


def holders_per_district(holders: DataFrame) -> DataFrame:
    """Distinct holders per stored district value (null included)."""
    return holders.groupBy("district_id").agg(F.countDistinct("client_id").alias("holders"))


def cards_by_district_type(cards: DataFrame, dispositions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct cards per (district of the card's account, exact card type).

    Links and homes are deduplicated before the joins: repeated dispositions
    or accounts rows cannot change a distinct count, and dropping them keeps
    the join inputs small.
    """
    links = dispositions.select("disp_id", "account_id").distinct()
    homes = accounts.select("account_id", "district_id").distinct()
    paired = (
        cards.select("card_id", "disp_id", "type")
        .join(links, on="disp_id", how="left")
        .join(homes, on="account_id", how="left")
    )
    return paired.groupBy("district_id", "type").agg(F.countDistinct("card_id").alias("cards"))


def loan_owners(loans: DataFrame, dispositions: DataFrame, holders: DataFrame) -> DataFrame:
    """Each loan with every holder who owns its account (type exactly OWNER).

    A loan without an owner keeps one row with null holder columns. Inputs
    are deduplicated first, so repeated rows never repeat an output row.
    """
    owners = (
        dispositions.where(F.col("type") == F.lit("OWNER"))
        .select("account_id", "client_id")
        .distinct()
    )
    people = holders.select("client_id", "gender", "birth_date").distinct()
    return (
        loans.select("loan_id", "account_id")
        .distinct()
        .join(owners, on="account_id", how="left")
        .join(people, on="client_id", how="left")
        .select("loan_id", "account_id", "client_id", "gender", "birth_date")
        .distinct()
    )


# Reference SQL (DuckDB dialect) over views named after the tables.
AVG_LOAN_BY_DISTRICT_SQL = """
SELECT a.district_id, avg(l.amount) AS average_amount
FROM loans l LEFT JOIN accounts a ON l.account_id = a.account_id
GROUP BY a.district_id
ORDER BY a.district_id NULLS FIRST
"""

AVG_LOAN_BY_DISTRICT_NAMED_SQL = """
WITH r AS (
  SELECT a.district_id, avg(l.amount) AS average_amount
  FROM loans l LEFT JOIN accounts a ON l.account_id = a.account_id
  GROUP BY a.district_id
)
SELECT r.district_id, d.A2 AS district_name, d.A3 AS region, r.average_amount
FROM r LEFT JOIN districts d ON r.district_id = d.district_id
ORDER BY r.district_id NULLS FIRST
"""

AVG_LOAN_BY_DISTRICT_STATUS_SQL = """
SELECT a.district_id, l.status, count(*) AS loans, avg(l.amount) AS average_amount
FROM loans l LEFT JOIN accounts a ON l.account_id = a.account_id
GROUP BY a.district_id, l.status
"""

AVG_LOAN_BY_REGION_SQL = """
SELECT d.A3 AS region, count(*) AS loans, avg(l.amount) AS average_amount
FROM loans l
LEFT JOIN accounts a ON l.account_id = a.account_id
LEFT JOIN districts d ON a.district_id = d.district_id
GROUP BY d.A3
"""

AVG_ORDER_BY_DISTRICT_SQL = """
SELECT a.district_id, count(*) AS orders, avg(o.amount) AS average_amount
FROM payment_orders o LEFT JOIN accounts a ON o.account_id = a.account_id
GROUP BY a.district_id
ORDER BY a.district_id NULLS FIRST
"""

DISTRICT_LOAN_RANK_SQL = """
WITH r AS (
  SELECT a.district_id, avg(l.amount) AS average_amount
  FROM loans l LEFT JOIN accounts a ON l.account_id = a.account_id
  GROUP BY a.district_id
)
SELECT district_id, average_amount,
       CAST(rank() OVER (ORDER BY average_amount DESC) AS INTEGER) AS rank
FROM r
WHERE district_id IS NOT NULL AND average_amount IS NOT NULL AND NOT isnan(average_amount)
"""

LEFT_LOOKUP_SQL = """
SELECT l.account_id, l.loan_id, l.amount, a.district_id
FROM loans l LEFT JOIN accounts a ON l.account_id = a.account_id
"""

GROUP_AVG_SQL = """
SELECT status, avg(amount) AS average_amount FROM loans GROUP BY status
"""

ACCOUNTS_PER_DISTRICT_SQL = """
SELECT district_id, count(DISTINCT account_id) AS accounts FROM accounts GROUP BY district_id
"""

HOLDERS_PER_DISTRICT_SQL = """
SELECT district_id, count(DISTINCT client_id) AS holders FROM holders GROUP BY district_id
"""

CARDS_BY_DISTRICT_TYPE_SQL = """
SELECT a.district_id, c.type, count(DISTINCT c.card_id) AS cards
FROM cards c
LEFT JOIN dispositions d ON c.disp_id = d.disp_id
LEFT JOIN accounts a ON d.account_id = a.account_id
GROUP BY a.district_id, c.type
"""

LOAN_OWNERS_SQL = """
SELECT DISTINCT l.loan_id, l.account_id, o.client_id, h.gender, h.birth_date
FROM loans l
LEFT JOIN (SELECT DISTINCT account_id, client_id FROM dispositions WHERE type = 'OWNER') o
  ON l.account_id = o.account_id
LEFT JOIN holders h ON o.client_id = h.client_id
"""
