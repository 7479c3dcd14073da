"""Arrears model: every loan scored; held-out accuracy on a known signal."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerflow.catalog import ACCOUNTS, DISPOSITIONS, HOLDERS, LOANS, POSTINGS
from ledgerflow.plans import model, runs
from ledgerflow.sources.readers import read_table


def test_every_loan_is_scored(spark, data_dir):
    root = f"{data_dir}/odd"
    scored = runs.loan_status_model(spark, root)
    loans = read_table(spark, root, "loans")
    assert scored.count() == loans.count()
    assert scored.select("loan_id").exceptAll(loans.select("loan_id")).count() == 0
    bounds = scored.agg(F.min("score"), F.max("score"), F.count(F.when(F.col("score").isNull(), 1))).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0 and bounds[2] == 0
    assert scored.where("held_out").count() == 0, "all labelled loans are learned from by default"


def test_learns_a_known_signal_on_held_out_loans(spark, data_dir):
    # Made-up bank: accounts whose balance ever went negative default (B),
    # the others repay (A). The model must recover this on held-out loans.
    n = 600
    accounts = spark.createDataFrame([(i, 1 + i % 5, "MONTHLY_FEE", "1995-01-01") for i in range(n)], ACCOUNTS.ddl())
    postings = spark.createDataFrame(
        [
            (i * 10 + k, i, "1996-01-01", "VYDAJ", None, 100.0, (-50.0 if i % 4 == 0 else 500.0) + k, None, None, None, None)
            for i in range(n)
            for k in range(3)
        ],
        POSTINGS.ddl(),
    )
    loans = spark.createDataFrame(
        [(10_000 + i, i, "1997-01-01", 1000.0 + i % 7, 24, 50.0, "B" if i % 4 == 0 else "A") for i in range(n)],
        LOANS.ddl(),
    )
    holders = spark.createDataFrame([(i, "F", "1960-01-01", 1) for i in range(n)], HOLDERS.ddl())
    dispositions = spark.createDataFrame([(i, i, i, "OWNER") for i in range(n)], DISPOSITIONS.ddl())
    districts = read_table(spark, f"{data_dir}/sf0.001", "districts")
    scored = model.loan_status_model(
        loans, accounts, districts, postings, dispositions, holders, holdout_percent=20
    )
    assert model.held_out_auc(scored) > 0.95
    held = scored.where("held_out")
    accuracy = held.agg(F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()[0]
    assert accuracy > 0.9


def test_history_stops_before_the_loan_and_ignores_repeats(spark, data_dir):
    # Made-up account with postings before and after its loan; the loan row is repeated.
    accounts = spark.createDataFrame([(1, 1, "MONTHLY_FEE", "1995-01-01")], ACCOUNTS.ddl())
    postings = spark.createDataFrame(
        [
            (1, 1, "1996-01-05", "PRIJEM", None, 100.0, 100.0, None, None, None, None),
            (2, 1, "1996-02-05", "VYDAJ", None, 40.0, 60.0, None, None, None, None),
            (3, 1, "1996-03-05", "VYDAJ", None, 500.0, -440.0, None, None, None, None),
        ],
        POSTINGS.ddl(),
    )
    loans = spark.createDataFrame(
        [(7, 1, "1996-03-01", 1000.0, 12, 90.0, "A"), (7, 1, "1996-03-01", 1000.0, 12, 90.0, "A")], LOANS.ddl()
    )
    holders = spark.createDataFrame([(1, "F", "1960-01-01", 1)], HOLDERS.ddl())
    dispositions = spark.createDataFrame([(1, 1, 1, "OWNER")], DISPOSITIONS.ddl())
    districts = read_table(spark, f"{data_dir}/sf0.001", "districts")
    rows = model.loan_features(loans, accounts, districts, postings, dispositions, holders).collect()
    assert len(rows) == 2
    for row in rows:
        assert row.postings == 2 and row.credits == 100.0 and row.debits == 40.0
        assert row.min_balance == 60.0 and row.negative_postings == 0
