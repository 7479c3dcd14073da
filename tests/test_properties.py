"""Cleaning identities on generated dirty rows (nulls, repeats, unknown keys)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerflow.operators.relational import filter_existing, missing_parent
from ledgerflow.plans.cleaning import clean_transactions

ACCOUNTS = "account_id bigint, district_id bigint"
POSTINGS = "trans_id bigint, account_id bigint, type string, amount double"

keys = st.one_of(st.none(), st.integers(min_value=1, max_value=12))
types = st.sampled_from(["PRJIEM", "PRIJEM", "prjiem", "PRJIEM ", "VYDAJ", "", None])
amounts = st.one_of(st.none(), st.just(float("nan")), st.floats(-1e6, 1e6, allow_nan=False))
account_rows = st.lists(st.tuples(keys, st.one_of(st.none(), st.integers(1, 5))), max_size=15)
posting_rows = st.lists(st.tuples(st.integers(1, 50), keys, types, amounts), max_size=40)


def multiset(df) -> list:
    return sorted((tuple("NaN" if v != v else v for v in r) for r in df.collect()), key=repr)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(account_rows, posting_rows, st.integers(1, 4))
def test_cleaning_identities(spark, accounts_data, postings_data, parts):
    accounts = spark.createDataFrame(accounts_data, ACCOUNTS)
    postings = spark.createDataFrame(postings_data, POSTINGS)

    kept = filter_existing(postings, accounts, "account_id")
    inner = postings.join(accounts.select("account_id").distinct(), "account_id", "inner")
    assert multiset(kept) == multiset(inner)

    dropped = missing_parent(postings, accounts, "account_id")
    assert kept.count() + dropped.count() == postings.count()
    assert multiset(kept.unionByName(dropped.drop("reason")).select(*postings.columns)) == multiset(postings)

    spread = clean_transactions(postings.repartition(parts), accounts.repartition(parts))
    assert multiset(spread) == multiset(clean_transactions(postings, accounts))
