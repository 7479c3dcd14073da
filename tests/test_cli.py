"""Command lines of the batch and streaming jobs."""

from __future__ import annotations

import os

from ledgerflow.__main__ import main as batch_main
from ledgerflow.plans.cleaning import clean_transactions
from ledgerflow.sources.readers import read_table
from ledgerflow.sources.sinks import write_parquet
from ledgerflow.streaming.__main__ import main as stream_main


def test_batch_command(spark, data_dir, workdir, capsys):
    root = f"{data_dir}/sf0.001"
    assert batch_main(["--input-root", root, "--output-root", f"{workdir}/out"]) == 0
    assert '"status": "success"' in capsys.readouterr().out
    expected = clean_transactions(read_table(spark, root, "postings"), read_table(spark, root, "accounts"))
    got = spark.read.parquet(f"{workdir}/out/cleaned-transactions.parquet.gzip")
    assert got.count() == expected.count()


def test_stream_command_once(spark, data_dir, workdir):
    root = f"{data_dir}/sf0.001"
    postings = read_table(spark, root, "postings")
    write_parquet(postings.repartition(2), f"{workdir}/landing", compression="snappy")
    args = [
        "clean", "--source", f"{workdir}/landing", "--accounts-root", root,
        "--output", f"{workdir}/cleaned", "--quarantine", f"{workdir}/orphans",
        "--checkpoint", f"{workdir}/progress", "--once",
    ]
    assert stream_main(args) == 0
    expected = clean_transactions(postings, read_table(spark, root, "accounts"))
    assert spark.read.parquet(f"{workdir}/cleaned").count() == expected.count()
    assert os.path.isdir(f"{workdir}/progress")
