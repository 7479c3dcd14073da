"""Sinks: gzip Parquet, text with a header per file, whole-folder overwrite."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerflow.catalog import LOANS
from ledgerflow.plans import runs
from ledgerflow.sources.readers import read_csv, read_table
from ledgerflow.sources.sinks import write_csv, write_parquet


def parts(folder: str, suffix: str) -> list[str]:
    return sorted(p for p in glob.glob(os.path.join(folder, "part-*")) if p.endswith(suffix))


def test_parquet_sink_uses_gzip_inside_parquet(spark, data_dir, workdir):
    postings = read_table(spark, f"{data_dir}/sf0.001", "postings")
    target = os.path.join(workdir, "out.parquet.gzip")
    write_parquet(postings.repartition(3), target)
    files = parts(target, ".parquet")
    assert len(files) == 3, "no forced single file"
    for path in files:
        meta = pq.ParquetFile(path).metadata
        assert meta.row_group(0).column(0).compression == "GZIP"
    back = spark.read.parquet(target)
    assert back.schema == postings.schema
    assert back.exceptAll(postings).count() == 0 and postings.exceptAll(back).count() == 0


def test_overwrite_replaces_earlier_contents(spark, data_dir, workdir):
    loans = read_table(spark, f"{data_dir}/sf0.01", "loans")
    target = os.path.join(workdir, "loans")
    write_parquet(loans, target)
    os.makedirs(os.path.join(target, "_temporary", "0"), exist_ok=True)
    with open(os.path.join(target, "part-99999-stale.parquet"), "wb") as handle:
        handle.write(b"made-up leftover of an interrupted run")
    subset = loans.where(F.col("status") == "C")
    write_parquet(subset, target)
    assert not os.path.exists(os.path.join(target, "part-99999-stale.parquet"))
    assert not os.path.exists(os.path.join(target, "_temporary"))
    back = spark.read.parquet(target)
    assert back.count() == subset.count()
    assert back.where(F.col("status") != "C").count() == 0


def test_csv_sink_writes_header_in_every_file(spark, data_dir, workdir):
    loans = read_table(spark, f"{data_dir}/sf0.01", "loans")
    target = os.path.join(workdir, "loans.csv")
    write_csv(loans.repartition(3), target)
    header = ";".join(LOANS.column_names)
    files = parts(target, ".csv")
    assert len(files) == 3
    for path in files:
        with open(path, encoding="utf-8") as handle:
            assert handle.readline().rstrip("\n") == header
    back = read_csv(spark, target, LOANS.schema)
    assert back.count() == loans.count()


def test_csv_sink_empty_result_still_has_header(spark, workdir):
    empty = spark.createDataFrame([], LOANS.schema)
    target = os.path.join(workdir, "empty.csv")
    write_csv(empty, target)
    files = parts(target, ".csv")
    assert files
    with open(files[0], encoding="utf-8") as handle:
        assert handle.read().startswith("loan_id;account_id")


def test_csv_sink_trims_strings_and_writes_null_as_empty(spark, workdir):
    rows = spark.createDataFrame(
        [(1, None, " d ", float("nan"), 12, 1.0, "a "), (2, 5, "d", None, 0, 2.0, " ")], LOANS.schema
    )
    target = os.path.join(workdir, "trim.csv")
    write_csv(rows.coalesce(1), target)
    text = open(parts(target, ".csv")[0], encoding="utf-8").read().splitlines()
    assert text[1] == '1;;d;NaN;12;1.0;a'
    back = {r.loan_id: r for r in read_csv(spark, target, LOANS.schema).collect()}
    assert back[1].status == "a" and back[1].amount != back[1].amount and back[1].account_id is None
    assert back[2].status is None and back[2].amount is None


def test_uri_roots_touch_only_the_two_roots(spark, data_dir, workdir):
    source = f"file://{data_dir}/sf0.001"
    target = f"file://{workdir}/out"
    back = runs.copy_table(spark, source, target, "accounts")
    stored = read_table(spark, source, "accounts")
    assert back.exceptAll(stored).count() == 0 and stored.exceptAll(back).count() == 0
    assert os.listdir(workdir) == ["out"]
    assert os.listdir(os.path.join(workdir, "out")) == ["accounts.parquet"]


def test_partitions_spread_the_write(spark, workdir):
    path = os.path.join(workdir, "spread")
    write_parquet(spark.range(100).coalesce(1), path, partitions=4)
    assert len([name for name in os.listdir(path) if name.startswith("part-")]) == 4
    assert spark.read.parquet(path).count() == 100
