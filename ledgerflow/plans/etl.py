"""The batch job: load the eight tables, write cleaned transactions and the loan report.

Layout under the output root::

    cleaned-transactions.parquet.gzip/          gzip-coded Parquet part files
    quarantine/orphan-transactions.parquet.gzip/ the postings cleaning dropped, with reason
    aggregations/avg-loan-by-district.csv/      ';' text, header in every part, district order

Every table is opened (and its path checked) before anything is written, so
a missing input fails the run with no output touched. Each output folder is
replaced whole, which also clears files left by an interrupted earlier run;
a rerun over the same inputs gives the same contents. Failures raise: there
is no success status without the writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from ledgerflow.plans.cleaning import clean_transactions, orphan_transactions
from ledgerflow.plans.reports import avg_loan_by_district
from ledgerflow.sources.readers import load_tables, read_csv
from ledgerflow.sources.sinks import write_csv, write_parquet

CLEANED_FOLDER = "cleaned-transactions.parquet.gzip"
QUARANTINE_FOLDER = "quarantine/orphan-transactions.parquet.gzip"
REPORT_FOLDER = "aggregations/avg-loan-by-district.csv"

REPORT_SCHEMA = StructType(
    [StructField("district_id", LongType(), True), StructField("average_amount", DoubleType(), True)]
)


def output_paths(output_root: str) -> dict[str, str]:
    root = output_root.rstrip("/")
    return {
        "cleaned_transactions": f"{root}/{CLEANED_FOLDER}",
        "orphan_transactions": f"{root}/{QUARANTINE_FOLDER}",
        "avg_loan_by_district": f"{root}/{REPORT_FOLDER}",
    }


def write_cleaned_transactions(
    postings: DataFrame, accounts: DataFrame, path: str, partitions: int | None = None
) -> None:
    """Cleaned transactions as gzip-coded Parquet, one part file per task.

    ``partitions`` spreads the rows over that many tasks before the write,
    for inputs whose few row groups would leave it to a few tasks.
    """
    write_parquet(clean_transactions(postings, accounts), path, compression="gzip", partitions=partitions)


def write_orphan_transactions(
    postings: DataFrame, accounts: DataFrame, path: str, partitions: int | None = None
) -> None:
    """The postings cleaning drops, with the reason, as gzip-coded Parquet."""
    write_parquet(orphan_transactions(postings, accounts), path, compression="gzip", partitions=partitions)


def write_loan_report(loans: DataFrame, accounts: DataFrame, path: str) -> None:
    """The district report as ';' text with a header; part files in name order follow district order."""
    write_csv(avg_loan_by_district(loans, accounts), path, sep=";", header=True)


def read_loan_report(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, REPORT_SCHEMA, sep=";", header=True)


def run(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    fmt: str = "parquet",
    partitions: int | None = None,
) -> dict[str, object]:
    """Run the whole batch job and return its status and output folders.

    ``fmt`` is the stored layout of the inputs (``parquet`` or ``csv``).
    ``partitions`` spreads both postings outputs over that many tasks. Every
    run replaces all three outputs. Raises on any failure instead of reporting
    it as a status.
    """
    tables = load_tables(spark, input_root, fmt=fmt)
    paths = output_paths(output_root)
    postings, accounts = tables["postings"], tables["accounts"]
    write_cleaned_transactions(postings, accounts, paths["cleaned_transactions"], partitions)
    write_orphan_transactions(postings, accounts, paths["orphan_transactions"], partitions)
    write_loan_report(tables["loans"], accounts, paths["avg_loan_by_district"])
    return {"status": "success", "outputs": paths}
