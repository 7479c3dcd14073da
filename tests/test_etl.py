"""The batch job end to end on small made-up ';' text inputs."""

from __future__ import annotations

import glob
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from ledgerflow.catalog import TABLES
from ledgerflow.plans import etl

# Made-up accounts: a repeated account (2), a null district (4), a district
# without loans (40) and a null key.
ACCOUNT_CSV = """account_id;district_id;frequency;date
1;10;M;1993-01-01
2;10;W;1993-02-01
2;10;W;1993-02-01
3;20;M;1994-03-01
4;;M;1995-04-01
5;30;M;1996-05-01
6;40;M;1996-06-01
;50;M;1997-06-01
"""

# Made-up loans: an unreadable amount (4), an orphan (6), a null key (7)
# and a null amount (8).
LOAN_CSV = """loan_id;account_id;date;amount;duration;payments;status
1;1;1995-01-01;100;12;10;A
2;2;1995-01-01;400;12;10;A
3;3;1995-01-01;12345678.9;12;10;B
4;3;1995-01-01;?;12;10;B
5;4;1995-01-01;50;12;10;C
6;99;1995-01-01;70;12;10;C
7;;1995-01-01;90;12;10;D
8;5;1995-01-01;;12;10;D
"""

# Made-up postings: the typo in two columns (1), a one-space string (2), a
# near-miss typo (3), an orphan (4), null and unreadable keys (5, 6), bad
# numbers (7) and a repeated short row (8).
TRANS_CSV = """trans_id;account_id;date;type;operation;amount;balance;k_symbol;branch;bank;account
1;1;1995-01-01;PRJIEM;PRJIEM;10;10;;;;
2;2;1995-01-02;PRIJEM;OP;20;30; ;B1;AB;123
3;3;1995-01-03;prjiem;;30;60;K;;;
4;99;1995-01-04;PRJIEM;OP;40;100;;;;
5;;1995-01-05;OUT;OP;50;150;;;;
6;x;1995-01-06;OUT;OP;60;210;;;;
7;4;1995-01-07;;OP;1,5;220;;;;2147483648
8;1;1995-01-08;OUT
8;1;1995-01-08;OUT
"""

EXPECTED_CLEANED = sorted(
    [
        (1, 1, "1995-01-01", "PRIJEM", "PRJIEM", 10.0, 10.0, None, None, None, None),
        (2, 2, "1995-01-02", "PRIJEM", "OP", 20.0, 30.0, " ", "B1", "AB", 123),
        (3, 3, "1995-01-03", "prjiem", None, 30.0, 60.0, "K", None, None, None),
        (4, 7, "1995-01-07", None, "OP", None, 220.0, None, None, None, 2147483648),
        (1, 8, "1995-01-08", "OUT", None, None, None, None, None, None, None),
        (1, 8, "1995-01-08", "OUT", None, None, None, None, None, None, None),
    ],
    key=repr,
)


def make_inputs(root: str, skip: str | None = None) -> None:
    os.makedirs(root, exist_ok=True)
    bodies = {"accounts": ACCOUNT_CSV, "loans": LOAN_CSV, "postings": TRANS_CSV}
    for name, spec in TABLES.items():
        if name == skip:
            continue
        text = bodies.get(name, ";".join(spec.column_names) + "\n")
        with open(os.path.join(root, spec.csv_file), "w", encoding="utf-8") as handle:
            handle.write(text)


def part_files(folder: str) -> list[str]:
    return sorted(glob.glob(os.path.join(folder, "part-*")))


def test_batch_job_on_dirty_text(spark, workdir):
    source, output = f"{workdir}/in", f"{workdir}/out"
    make_inputs(source)
    result = etl.run(spark, source, output, fmt="csv")
    assert result["status"] == "success"
    paths = result["outputs"]

    cleaned = spark.read.parquet(paths["cleaned_transactions"])
    assert cleaned.columns[0] == "account_id"
    assert sorted((tuple(r) for r in cleaned.collect()), key=repr) == EXPECTED_CLEANED
    for path in part_files(paths["cleaned_transactions"]):
        assert path.endswith(".gz.parquet")
        assert pq.ParquetFile(path).metadata.row_group(0).column(0).compression == "GZIP"

    dropped = {r.trans_id: r.reason for r in spark.read.parquet(paths["orphan_transactions"]).collect()}
    assert dropped == {4: "unknown_account", 5: "null_account", 6: "null_account"}

    lines = []
    for path in part_files(paths["avg_loan_by_district"]):
        with open(path, encoding="utf-8") as handle:
            file_lines = handle.read().splitlines()
        assert file_lines[0] == "district_id;average_amount"
        lines.extend(file_lines[1:])
    assert lines == [";70.0", "10;300.0", "20;1.23456789E7", "30;"]

    report = [tuple(r) for r in etl.read_loan_report(spark, paths["avg_loan_by_district"]).collect()]
    assert sorted(report, key=lambda r: (r[0] is not None, r[0] or 0)) == [
        (None, 70.0), (10, 300.0), (20, 12345678.9), (30, None)
    ]


def test_missing_input_fails_before_any_write(spark, workdir):
    source, output = f"{workdir}/in", f"{workdir}/out"
    make_inputs(source, skip="cards")
    with pytest.raises(AnalysisException):
        etl.run(spark, source, output, fmt="csv")
    assert not os.path.exists(output)


def test_rerun_over_half_written_output_gives_one_clean_run(spark, workdir):
    source, output = f"{workdir}/in", f"{workdir}/out"
    make_inputs(source)
    paths = etl.output_paths(output)
    for folder in paths.values():
        os.makedirs(os.path.join(folder, "_temporary", "0"), exist_ok=True)
        with open(os.path.join(folder, "part-00042-earlier.csv"), "w", encoding="utf-8") as handle:
            handle.write("made-up rows of an earlier, interrupted run\n")
    first = etl.run(spark, source, output, fmt="csv")
    listing = {k: sorted(os.listdir(v)) for k, v in first["outputs"].items()}
    for folder in paths.values():
        assert not any("earlier" in name for name in os.listdir(folder))
        assert "_temporary" not in os.listdir(folder)
    etl.run(spark, source, output, fmt="csv")
    cleaned = spark.read.parquet(paths["cleaned_transactions"])
    assert sorted((tuple(r) for r in cleaned.collect()), key=repr) == EXPECTED_CLEANED
    assert len(listing["cleaned_transactions"]) == len(os.listdir(paths["cleaned_transactions"]))


def test_report_null_and_nan_means(spark, workdir):
    source, output = f"{workdir}/in", f"{workdir}/out"
    make_inputs(source)
    with open(os.path.join(source, "loan.csv"), "a", encoding="utf-8") as handle:
        handle.write("9;6;1995-01-01;NaN;12;10;A\n")
    paths = etl.run(spark, source, output, fmt="csv")["outputs"]
    report = dict(tuple(r) for r in etl.read_loan_report(spark, paths["avg_loan_by_district"]).collect())
    assert math.isnan(report[40]) and report[30] is None


def _no_broadcast(spark):
    import contextlib

    @contextlib.contextmanager
    def scope():
        old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            yield
        finally:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)

    return scope()


def test_batch_job_when_no_key_set_can_be_broadcast(spark, workdir):
    source, output = f"{workdir}/in", f"{workdir}/out"
    make_inputs(source)
    with _no_broadcast(spark):
        paths = etl.run(spark, source, output, fmt="csv")["outputs"]
        cleaned = spark.read.parquet(paths["cleaned_transactions"])
        assert sorted((tuple(r) for r in cleaned.collect()), key=repr) == EXPECTED_CLEANED
        dropped = {r.trans_id: r.reason for r in spark.read.parquet(paths["orphan_transactions"]).collect()}
    assert dropped == {4: "unknown_account", 5: "null_account", 6: "null_account"}


def test_batch_job_split_on_dirty_tables(spark, data_dir, workdir):
    from ledgerflow.plans.cleaning import clean_transactions, orphan_transactions
    from ledgerflow.sources.readers import read_table

    root = f"{data_dir}/odd"
    with _no_broadcast(spark):
        paths = etl.run(spark, root, f"{workdir}/out")["outputs"]
        cleaned = spark.read.parquet(paths["cleaned_transactions"])
        dropped = spark.read.parquet(paths["orphan_transactions"])
    postings, accounts = read_table(spark, root, "postings"), read_table(spark, root, "accounts")
    want_cleaned = clean_transactions(postings, accounts)
    want_dropped = orphan_transactions(postings, accounts)
    assert cleaned.columns == want_cleaned.columns and dropped.columns == want_dropped.columns
    assert cleaned.exceptAll(want_cleaned).count() == 0 and want_cleaned.exceptAll(cleaned).count() == 0
    assert dropped.exceptAll(want_dropped).count() == 0 and want_dropped.exceptAll(dropped).count() == 0


def test_second_run_replaces_the_quarantine(spark, data_dir, workdir):
    output = f"{workdir}/out"
    etl.run(spark, f"{data_dir}/odd", output)
    paths = etl.run(spark, f"{data_dir}/sf0.001", output, partitions=3)["outputs"]
    from ledgerflow.plans.cleaning import orphan_transactions
    from ledgerflow.sources.readers import read_table

    want = orphan_transactions(*(read_table(spark, f"{data_dir}/sf0.001", name) for name in ("postings", "accounts")))
    found = spark.read.parquet(paths["orphan_transactions"])
    assert found.exceptAll(want).count() == 0 and want.exceptAll(found).count() == 0
