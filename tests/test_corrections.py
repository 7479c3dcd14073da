"""Last-received version per posting, against a brute-force pass over the file in order."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest

from ledgerflow.catalog import POSTINGS
from ledgerflow.plans import runs


def norm(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_corrected_postings_keep_the_last_version(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    table = pq.read_table(f"{root}/postings.parquet").to_pylist()
    last = {}
    for row in table:
        last[row["trans_id"]] = tuple(row[c] for c in POSTINGS.column_names)
    got = runs.corrected_postings(spark, root)
    assert got.columns == POSTINGS.column_names
    rows = [norm(tuple(r)) for r in got.collect()]
    assert len(rows) == len(last)
    assert sorted(rows, key=repr) == sorted((norm(v) for v in last.values()), key=repr)


def test_later_part_file_wins_whatever_its_time(spark, workdir):
    """Made-up corrections: the part file with the later row was written first."""
    import os


    folder = os.path.join(workdir, "postings.parquet")
    for name, amount in (("part-00000", 1.0), ("part-00001", 2.0)):
        values = {"trans_id": 7, "account_id": 1, "amount": amount}
        row = [values.get(column) for column in POSTINGS.column_names]
        spark.createDataFrame([row], POSTINGS.schema).toPandas().to_parquet(os.path.join(workdir, name))
        os.makedirs(folder, exist_ok=True)
        os.rename(os.path.join(workdir, name), os.path.join(folder, f"{name}.parquet"))
    os.utime(os.path.join(folder, "part-00001.parquet"), (1, 1))
    kept = runs.corrected_postings(spark, workdir).collect()
    assert [row.amount for row in kept] == [2.0]


def test_day_with_a_line_end_is_no_day(spark):
    from ledgerflow.functions.columns import is_iso_day

    days = spark.createDataFrame([("1995-01-01",), ("1995-01-01\n",)], "date string")
    assert [row[0] for row in days.select(is_iso_day("date")).collect()] == [True, False]


def test_whole_rows_are_sorted_once(spark, data_dir):
    plan = runs.corrected_postings(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1
