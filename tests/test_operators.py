"""Operator semantics on small hand-built rows, including the odd cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.columns import TYPE_FIXES, iso_month, recode
from ledgerflow.operators.relational import (
    distinct_keys,
    filter_existing,
    group_avg,
    lookup,
    missing_parent,
    replace_values,
)

ACCOUNTS = "account_id bigint, district_id bigint"
POSTINGS = "trans_id bigint, account_id bigint, type string, operation string, amount double"


@pytest.fixture
def accounts(spark):
    return spark.createDataFrame(
        [(1, 10), (2, 10), (2, 10), (3, 20), (4, None), (5, 30), (6, 40), (None, 50)], ACCOUNTS
    )


@pytest.fixture
def postings(spark):
    return spark.createDataFrame(
        [
            (1, 1, "PRJIEM", "PRJIEM", 10.0),
            (2, 2, "PRIJEM", "OP", 20.0),
            (3, 3, "prjiem", None, 30.0),
            (4, 99, "PRJIEM", "OP", 40.0),
            (5, None, "OUT", "OP", 50.0),
            (6, 4, None, "OP", float("nan")),
            (7, 1, "PRJIEM ", None, None),
            (7, 1, "PRJIEM ", None, None),
            (8, 5, "PŘÍJEM", "x", 1.0),
            (9, 5, "xPRJIEMx", "x", 1.0),
            (10, 5, "", "x", 1.0),
        ],
        POSTINGS,
    )


def test_replace_values_is_whole_value_and_column_limited(postings):
    out = {r.trans_id: r for r in replace_values(postings, TYPE_FIXES, ["type"]).collect()}
    assert out[1].type == "PRIJEM" and out[1].operation == "PRJIEM"
    assert out[3].type == "prjiem" and out[7].type == "PRJIEM " and out[8].type == "PŘÍJEM"
    assert out[9].type == "xPRJIEMx" and out[10].type == "" and out[6].type is None
    assert replace_values(postings, TYPE_FIXES, ["type"]).columns == postings.columns
    with pytest.raises(ValueError):
        replace_values(postings, TYPE_FIXES, ["nope"])


def test_mappings_do_not_chain(spark):
    df = spark.createDataFrame([("a",), ("b",)], "v string")
    out = sorted(r.v for r in df.select(recode("v", {"a": "b", "b": "c"}).alias("v")).collect())
    assert out == ["b", "c"]


def test_filter_existing_is_a_semi_join(postings, accounts):
    kept = filter_existing(postings, accounts, "account_id")
    assert kept.columns == ["account_id", "trans_id", "type", "operation", "amount"]
    assert sorted(r.trans_id for r in kept.collect()) == [1, 2, 3, 6, 7, 7, 8, 9, 10]
    inner = postings.join(accounts.select("account_id").distinct(), "account_id", "inner")
    assert kept.exceptAll(inner).count() == 0 and inner.exceptAll(kept).count() == 0


def test_missing_parent_is_the_exact_complement(postings, accounts):
    dropped = missing_parent(postings, accounts, "account_id")
    assert dropped.columns == postings.columns + ["reason"]
    reasons = {r.trans_id: r.reason for r in dropped.collect()}
    assert reasons == {4: "unknown_account", 5: "null_account"}
    kept = filter_existing(postings, accounts, "account_id")
    assert kept.count() + dropped.count() == postings.count()


def test_lookup_keeps_orphans_and_does_not_deduplicate(spark, accounts):
    loans = spark.createDataFrame(
        [(1, 1, 100.0), (2, 2, 400.0), (6, 99, 70.0), (7, None, 90.0)],
        "loan_id bigint, account_id bigint, amount double",
    )
    pairs = lookup(loans, accounts, "account_id", ["district_id"])
    assert pairs.columns == ["account_id", "loan_id", "amount", "district_id"]
    got = sorted((r.loan_id, r.district_id) for r in pairs.collect())
    assert got == [(1, 10), (2, 10), (2, 10), (6, None), (7, None)]


def test_group_avg_null_and_nan(spark):
    df = spark.createDataFrame(
        [("A", 1.0), ("A", 3.0), ("B", None), ("C", float("nan")), ("C", 1.0), (None, 5.0), ("c", 2.0)],
        "status string, amount double",
    )
    out = {r.status: r.average_amount for r in group_avg(df, "status", "amount", "average_amount").collect()}
    assert out["A"] == 2.0 and out["B"] is None and math.isnan(out["C"]) and out[None] == 5.0
    assert out["c"] == 2.0


def test_distinct_keys_keeps_one_null(accounts):
    keys = [r.account_id for r in distinct_keys(accounts, "account_id").collect()]
    assert sorted(keys, key=lambda k: (k is not None, k)) == [None, 1, 2, 3, 4, 5, 6]


def test_iso_month_only_for_exact_days(spark):
    df = spark.createDataFrame([("1995-03-07",), ("950307",), ("07.03.1995",), (None,), ("1995-03-07 ",)], "d string")
    got = [r.m for r in df.select(iso_month("d").alias("m")).collect()]
    assert got == ["1995-03", None, None, None, None]


def test_filters_push_down_through_the_semi_join(spark, data_dir):
    from ledgerflow.plans.cleaning import clean_transactions
    from ledgerflow.sources.readers import read_table

    root = f"{data_dir}/sf0.01"
    cleaned = clean_transactions(read_table(spark, root, "postings"), read_table(spark, root, "accounts"))
    plan = cleaned.where(F.col("bank") == "QX").select("account_id", "amount")._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in plan
    assert "PushedFilters: [IsNotNull(bank), EqualTo(bank,QX)" in plan or "EqualTo(bank,QX)" in plan
    assert "ReadSchema: struct<account_id:bigint,amount:double,bank:string>" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
