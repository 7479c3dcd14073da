"""Ready-to-run jobs over a data root: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is any folder or object-store prefix holding the tables as
``<table>.parquet``. Jobs that write (sinks, the batch run) put their output
in a fresh folder under the session's checkpoint root and return what they
read back, so the result shows what was actually stored.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.catalog import spec
from ledgerflow.functions.columns import TYPE_FIXES
from ledgerflow.operators.relational import (
    distinct_keys as distinct_key_values,
    filter_existing as keep_existing,
    group_avg as mean_by_group,
    lookup,
    replace_values as recode_values,
)
from ledgerflow.plans import activity, books, cleaning, counterparties, etl, forecast, loan_history, model, quality, reports, segments, unusual
from ledgerflow.session import scratch_folder
from ledgerflow.sources.readers import as_uri, load_tables, read_arrivals, read_csv, read_table
from ledgerflow.sources.sinks import write_csv, write_parquet


LOG = logging.getLogger(__name__)


def _open(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    tables = load_tables(spark, root, names)
    return [tables[n] for n in names]


# Typed scans ----------------------------------------------------------------

def scan_accounts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "accounts")


def scan_cards(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cards")


def scan_holders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "holders")


def scan_dispositions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dispositions")


def scan_districts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "districts")


def scan_loans(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "loans")


def scan_payment_orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "payment_orders")


def scan_postings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "postings")


def load_tables_counts(spark: SparkSession, root: str) -> DataFrame:
    """Open all eight tables (failing if any is missing) and count their rows."""
    return quality.table_counts(load_tables(spark, root))


def uri_roots(spark: SparkSession, root: str) -> DataFrame:
    """Copy accounts from an input root URI to an output root URI and read it back.

    A root without a scheme is taken as a local folder (``file://``).
    """
    return copy_table(spark, as_uri(root), as_uri(scratch_folder(spark, "uri-roots")), "accounts")


def copy_table(spark: SparkSession, input_root: str, output_root: str, name: str) -> DataFrame:
    """Read one declared table under ``input_root``, write it under ``output_root``, read it back."""
    target = f"{output_root.rstrip('/')}/{name}.parquet"
    write_parquet(read_table(spark, input_root, name), target)
    return read_table(spark, output_root, name)


# Sinks ----------------------------------------------------------------------

def parquet_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write postings as gzip Parquet into a fresh folder and read it back."""
    target = scratch_folder(spark, "parquet-sink")
    write_parquet(read_table(spark, root, "postings"), target, compression="gzip")
    return spark.read.parquet(target)


def csv_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write loans as ';' text with headers and read it back with the loans schema."""
    target = scratch_folder(spark, "csv-sink")
    write_csv(read_table(spark, root, "loans"), target)
    return read_csv(spark, target, spec("loans").schema)


def overwrite_rerun(spark: SparkSession, root: str) -> DataFrame:
    """Write all loans, then only status C to the same folder; the second write wins."""
    target = scratch_folder(spark, "overwrite")
    loans = read_table(spark, root, "loans")
    write_parquet(loans, target)
    write_parquet(loans.where(F.col("status") == F.lit("C")), target)
    return spark.read.parquet(target)


# Operators --------------------------------------------------------------------

def project(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "loans").select("loan_id", "account_id", "amount")


def replace_values(spark: SparkSession, root: str) -> DataFrame:
    postings = read_table(spark, root, "postings")
    return recode_values(postings, TYPE_FIXES, ["type"]).select("trans_id", "type", "operation")


def distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    return distinct_key_values(read_table(spark, root, "accounts"), "account_id")


def filter_existing(spark: SparkSession, root: str) -> DataFrame:
    postings, accounts = _open(spark, root, "postings", "accounts")
    narrow = postings.select("account_id", "trans_id", "amount")
    return keep_existing(narrow, accounts, "account_id")


def left_lookup(spark: SparkSession, root: str) -> DataFrame:
    loans, accounts = _open(spark, root, "loans", "accounts")
    return lookup(loans.select("account_id", "loan_id", "amount"), accounts, "account_id", ["district_id"])


def group_avg(spark: SparkSession, root: str) -> DataFrame:
    return mean_by_group(read_table(spark, root, "loans"), "status", "amount", "average_amount")


def sort_global(spark: SparkSession, root: str) -> DataFrame:
    """Accounts in district order, null district first.

    ``account_id`` breaks ties: the order by district is unchanged, and the
    range partitioner can split a district that holds most accounts over
    several tasks instead of sorting it in one.
    """
    accounts = read_table(spark, root, "accounts")
    return accounts.select("district_id", "account_id").orderBy(
        F.col("district_id").asc_nulls_first(), F.col("account_id").asc_nulls_first()
    )


# Cleaning -------------------------------------------------------------------

def clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    postings, accounts = _open(spark, root, "postings", "accounts")
    return cleaning.clean_transactions(postings, accounts)


def orphan_transactions(spark: SparkSession, root: str) -> DataFrame:
    postings, accounts = _open(spark, root, "postings", "accounts")
    return cleaning.orphan_transactions(postings, accounts)


def orphan_loans(spark: SparkSession, root: str) -> DataFrame:
    loans, accounts = _open(spark, root, "loans", "accounts")
    return cleaning.orphan_loans(loans, accounts)


def clean_payment_orders(spark: SparkSession, root: str) -> DataFrame:
    orders, accounts = _open(spark, root, "payment_orders", "accounts")
    return cleaning.clean_payment_orders(orders, accounts)


def orphan_payment_orders(spark: SparkSession, root: str) -> DataFrame:
    orders, accounts = _open(spark, root, "payment_orders", "accounts")
    return cleaning.orphan_payment_orders(orders, accounts)


def clean_dispositions(spark: SparkSession, root: str) -> DataFrame:
    dispositions, holders, accounts = _open(spark, root, "dispositions", "holders", "accounts")
    return cleaning.clean_dispositions(dispositions, holders, accounts)


def clean_cards(spark: SparkSession, root: str) -> DataFrame:
    cards, dispositions = _open(spark, root, "cards", "dispositions")
    return cleaning.clean_cards(cards, dispositions)


# Reports --------------------------------------------------------------------

def avg_loan_by_district(spark: SparkSession, root: str) -> DataFrame:
    loans, accounts = _open(spark, root, "loans", "accounts")
    return reports.avg_loan_by_district(loans, accounts)


def avg_loan_by_district_named(spark: SparkSession, root: str) -> DataFrame:
    loans, accounts, districts = _open(spark, root, "loans", "accounts", "districts")
    return reports.avg_loan_by_district_named(loans, accounts, districts)


def avg_loan_by_district_status(spark: SparkSession, root: str) -> DataFrame:
    loans, accounts = _open(spark, root, "loans", "accounts")
    return reports.avg_loan_by_district_status(loans, accounts)


def avg_loan_by_region(spark: SparkSession, root: str) -> DataFrame:
    loans, accounts, districts = _open(spark, root, "loans", "accounts", "districts")
    return reports.avg_loan_by_region(loans, accounts, districts)


def avg_order_by_district(spark: SparkSession, root: str) -> DataFrame:
    orders, accounts = _open(spark, root, "payment_orders", "accounts")
    return reports.avg_order_by_district(orders, accounts)


def district_loan_rank(spark: SparkSession, root: str) -> DataFrame:
    loans, accounts = _open(spark, root, "loans", "accounts")
    return reports.district_loan_rank(loans, accounts)


def approx_loan_quantiles_by_district(spark: SparkSession, root: str) -> DataFrame:
    loans, accounts = _open(spark, root, "loans", "accounts")
    return reports.approx_loan_quantiles_by_district(loans, accounts)


def accounts_per_district(spark: SparkSession, root: str) -> DataFrame:
    return reports.accounts_per_district(read_table(spark, root, "accounts"))


def holders_per_district(spark: SparkSession, root: str) -> DataFrame:
    return reports.holders_per_district(read_table(spark, root, "holders"))


def cards_by_district_type(spark: SparkSession, root: str) -> DataFrame:
    cards, dispositions, accounts = _open(spark, root, "cards", "dispositions", "accounts")
    return reports.cards_by_district_type(cards, dispositions, accounts)


def loan_owners(spark: SparkSession, root: str) -> DataFrame:
    loans, dispositions, holders = _open(spark, root, "loans", "dispositions", "holders")
    return reports.loan_owners(loans, dispositions, holders)


# Account activity -----------------------------------------------------------

def avg_transaction_by_account(spark: SparkSession, root: str) -> DataFrame:
    postings, accounts = _open(spark, root, "postings", "accounts")
    return activity.avg_transaction_by_account(postings, accounts)


def top_accounts_by_volume(spark: SparkSession, root: str) -> DataFrame:
    postings, accounts = _open(spark, root, "postings", "accounts")
    return activity.top_accounts_by_volume(postings, accounts)


def latest_balance_per_account(spark: SparkSession, root: str) -> DataFrame:
    postings, accounts = _open(spark, root, "postings", "accounts")
    return activity.latest_balance_per_account(postings, accounts)


def month_end_balances(spark: SparkSession, root: str) -> DataFrame:
    postings, accounts = _open(spark, root, "postings", "accounts")
    return activity.month_end_balances(postings, accounts)


def district_activity(spark: SparkSession, root: str) -> DataFrame:
    postings, accounts = _open(spark, root, "postings", "accounts")
    return activity.district_activity(postings, accounts)


def monthly_volume_by_type(spark: SparkSession, root: str) -> DataFrame:
    postings, accounts = _open(spark, root, "postings", "accounts")
    return activity.monthly_volume_by_type(postings, accounts)


def counterparty_bank_totals(spark: SparkSession, root: str) -> DataFrame:
    postings, accounts = _open(spark, root, "postings", "accounts")
    return activity.counterparty_bank_totals(postings, accounts)


def approx_distinct_accounts_by_district(spark: SparkSession, root: str) -> DataFrame:
    postings, accounts = _open(spark, root, "postings", "accounts")
    return activity.approx_distinct_accounts_by_district(postings, accounts)


def account_profile(spark: SparkSession, root: str) -> DataFrame:
    accounts, postings, loans, orders, dispositions = _open(
        spark, root, "accounts", "postings", "loans", "payment_orders", "dispositions"
    )
    return activity.account_profile(accounts, postings, loans, orders, dispositions)


def transaction_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return activity.transaction_type_counts(read_table(spark, root, "postings"))


def order_totals_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    return activity.order_totals_by_symbol(read_table(spark, root, "payment_orders"))


def _history(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``ledger`` or ``loan_statuses``; they come as Parquet only, with named columns."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def balance_continuity(spark: SparkSession, root: str) -> DataFrame:
    return books.balance_continuity(_history(spark, root, "ledger"))


def average_daily_balance(spark: SparkSession, root: str) -> DataFrame:
    return books.average_daily_balance(_history(spark, root, "ledger"), read_table(spark, root, "accounts"))


def loan_payment_match(spark: SparkSession, root: str) -> DataFrame:
    return books.loan_payment_match(read_table(spark, root, "loans"), _history(spark, root, "ledger"))


def arrears_by_vintage(spark: SparkSession, root: str) -> DataFrame:
    return books.arrears_by_vintage(read_table(spark, root, "loans"), _history(spark, root, "loan_statuses"))


def entry_loan_status(spark: SparkSession, root: str) -> DataFrame:
    return loan_history.entry_loan_status(_history(spark, root, "ledger"), _history(spark, root, "loan_statuses"))


def arrears_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Score the loans that run at the cut-off, and log how well the scores rank what happened later."""
    scored = forecast.arrears_forecast(
        read_table(spark, root, "loans"), _history(spark, root, "loan_statuses"), _history(spark, root, "ledger")
    ).checkpoint()
    LOG.info("pairs of loans that the scores rank right: %.3f", forecast.ranking_quality(scored))
    return scored


def arrears_survival(spark: SparkSession, root: str) -> DataFrame:
    return loan_history.arrears_survival(read_table(spark, root, "loans"), _history(spark, root, "loan_statuses"))


def recurring_payments(spark: SparkSession, root: str) -> DataFrame:
    return counterparties.recurring_payments(*_open(spark, root, "postings", "accounts"))


def unusual_postings(spark: SparkSession, root: str) -> DataFrame:
    """Postings far larger than the account's own in the 90 days before."""
    return unusual.unusual_postings(*_open(spark, root, "postings", "accounts"))


def counterparties_any_period(spark: SparkSession, root: str) -> DataFrame:
    """Store one summary of the counterparties per month, then answer every span of months from these."""
    path = scratch_folder(spark, "monthly-counterparties")
    write_parquet(counterparties.monthly_counterparties(*_open(spark, root, "postings", "accounts")), path)
    return counterparties.counterparties_in_spans(spark.read.parquet(path))


def counterparty_rank(spark: SparkSession, root: str) -> DataFrame:
    return counterparties.counterparty_rank(*_open(spark, root, "postings", "accounts"))


def loan_status_model(spark: SparkSession, root: str) -> DataFrame:
    """Train the arrears model on the labelled loans and score every loan."""
    tables = _open(spark, root, "loans", "accounts", "districts", "postings", "dispositions", "holders")
    return model.loan_status_model(*tables)


def account_segments(spark: SparkSession, root: str) -> DataFrame:
    """Sort accounts into five segments of similar behaviour."""
    return segments.account_segments(*_open(spark, root, "postings", "accounts"))


# Data quality -----------------------------------------------------------------

def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.integrity_report(load_tables(spark, root))


def not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.not_null_violations(load_tables(spark, root))


def duplicate_accounts(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_accounts(read_table(spark, root, "accounts"))


def duplicate_postings(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_postings(read_table(spark, root, "postings"))


def corrected_postings(spark: SparkSession, root: str) -> DataFrame:
    """Postings with each ``trans_id`` reduced to its last-received version."""
    return quality.corrected_postings(read_arrivals(spark, root, "postings"))


# Batch job --------------------------------------------------------------------

def etl_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the batch job from ``root`` into a fresh output root; return the report read back."""
    result = etl.run(spark, root, scratch_folder(spark, "etl"))
    return etl.read_loan_report(spark, result["outputs"]["avg_loan_by_district"])


def etl_rerun(spark: SparkSession, root: str) -> DataFrame:
    """Run the batch job twice over one output root; return the cleaned folder read back."""
    output_root = scratch_folder(spark, "etl-rerun")
    etl.run(spark, root, output_root)
    result = etl.run(spark, root, output_root)
    return spark.read.parquet(result["outputs"]["cleaned_transactions"])


def write_cleaned_transactions(spark: SparkSession, root: str) -> DataFrame:
    postings, accounts = _open(spark, root, "postings", "accounts")
    target = scratch_folder(spark, "cleaned")
    etl.write_cleaned_transactions(postings, accounts, target)
    return spark.read.parquet(target)


def write_loan_report(spark: SparkSession, root: str) -> DataFrame:
    loans, accounts = _open(spark, root, "loans", "accounts")
    target = scratch_folder(spark, "report")
    etl.write_loan_report(loans, accounts, target)
    return etl.read_loan_report(spark, target)



# Reference SQL (DuckDB dialect) for the text round trip of loans: the text
# writer trims outer spaces, and a string left empty reads back as null.
CSV_SINK_SQL = """
SELECT loan_id, account_id, NULLIF(trim(date), '') AS date, amount, duration, payments,
       NULLIF(trim(status), '') AS status
FROM loans
"""
