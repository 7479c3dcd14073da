"""Physical plans: where the shuffles are, and how a hot account is handled."""

from __future__ import annotations

import contextlib

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.relational import filter_existing
from ledgerflow.plans import activity, cleaning, runs
from ledgerflow.sources.readers import read_table


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextlib.contextmanager
def settings(spark, **conf):
    keys = {k.replace("__", "."): v for k, v in conf.items()}
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_building_the_cleaning_plan_runs_no_job(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    postings, accounts = read_table(spark, root, "postings"), read_table(spark, root, "accounts")
    spark.sparkContext.setJobGroup("cleaning-plan", "")
    try:
        cleaning.clean_transactions(postings, accounts)
        cleaning.orphan_transactions(postings, accounts)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("cleaning-plan")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


@pytest.fixture
def hot_postings(spark):
    # Made-up postings where one account holds most rows.
    rows = [(i, 1, float(i)) for i in range(60_000)] + [(100_000 + i, 2 + i % 300, 1.0) for i in range(6_000)]
    postings = spark.createDataFrame(rows, "trans_id bigint, account_id bigint, amount double").repartition(8)
    accounts = spark.createDataFrame([(a,) for a in range(1, 302)], "account_id bigint")
    return postings, accounts


def test_hot_account_partition_is_split_in_a_sort_merge_join(spark, hot_postings):
    postings, accounts = hot_postings
    with settings(
        spark,
        spark__sql__autoBroadcastJoinThreshold="-1",
        spark__sql__adaptive__autoBroadcastJoinThreshold="-1",
        spark__sql__adaptive__skewJoin__skewedPartitionThresholdInBytes="1KB",
        spark__sql__adaptive__skewJoin__skewedPartitionFactor="2",
        spark__sql__adaptive__advisoryPartitionSizeInBytes="16KB",
        spark__sql__adaptive__coalescePartitions__enabled="false",
    ):
        kept = filter_existing(postings, accounts, "account_id")
        plan = final_plan(kept)
        assert "SortMergeJoin" in plan and "LeftSemi" in plan
        assert "skew=true" in plan
        assert kept.count() == postings.count()


def test_per_account_figures_aggregate_before_the_join(spark, hot_postings):
    postings, accounts = hot_postings
    with settings(spark, spark__sql__autoBroadcastJoinThreshold="-1", spark__sql__adaptive__autoBroadcastJoinThreshold="-1"):
        plan = final_plan(activity.avg_transaction_by_account(postings, accounts))
    partial = plan.index("partial_count")
    join = plan.index("LeftSemi")
    assert join < partial, "the semi join sits above the partial aggregate in the plan tree"


@pytest.mark.parametrize(
    "job",
    [runs.clean_transactions, runs.avg_loan_by_district, runs.account_profile, runs.monthly_volume_by_type,
     runs.integrity_report, runs.latest_balance_per_account, runs.duplicate_postings],
    ids=lambda job: job.__name__,
)
def test_plans_stay_in_the_jvm(spark, data_dir, job):
    plan = final_plan(job(spark, f"{data_dir}/sf0.001"))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    df = runs.monthly_volume_by_type(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<account_id:bigint,date:string,type:string,amount:double>" in plan
    counterparties = runs.counterparty_bank_totals(spark, f"{data_dir}/sf0.001")
    plan = counterparties._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(bank)" in plan


def test_hot_account_loans_are_split_in_the_district_report(spark):
    # Made-up loans where one account holds most rows; accounts are copied.
    loans = spark.createDataFrame(
        [(i, 1, float(i % 97)) for i in range(60_000)] + [(100_000 + i, 2 + i % 300, 5.0) for i in range(6_000)],
        "loan_id bigint, account_id bigint, amount double",
    ).repartition(8)
    accounts = spark.createDataFrame(
        [(a, a % 7) for a in range(1, 302)] + [(1, 3)] * 50, "account_id bigint, district_id bigint"
    )
    from ledgerflow.plans.reports import loan_district_means, pair_with_district

    with settings(
        spark,
        spark__sql__autoBroadcastJoinThreshold="-1",
        spark__sql__adaptive__autoBroadcastJoinThreshold="-1",
        spark__sql__adaptive__skewJoin__skewedPartitionThresholdInBytes="1KB",
        spark__sql__adaptive__skewJoin__skewedPartitionFactor="2",
        spark__sql__adaptive__advisoryPartitionSizeInBytes="16KB",
        spark__sql__adaptive__coalescePartitions__enabled="false",
    ):
        means = loan_district_means(loans, accounts)
        plan = final_plan(means)
        assert "SortMergeJoin" in plan and "skew=true" in plan
        got = {r.district_id: r.average_amount for r in means.collect()}
    pairs = pair_with_district(loans, accounts, ["amount"])
    want = {r.district_id: r.m for r in pairs.groupBy("district_id").agg(F.avg("amount").alias("m")).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 1e-9 * max(1.0, abs(want[k])) for k in want)
