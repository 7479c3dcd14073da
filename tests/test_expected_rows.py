"""Reports on made-up rows with ties, nulls and repeats, against results worked out by hand."""

from __future__ import annotations

from ledgerflow.catalog import POSTINGS
from ledgerflow.plans import activity, quality, reports


def found(df):
    return {tuple(r) for r in df.collect()}


def test_districts_with_equal_means_share_a_rank(spark):
    accounts = spark.createDataFrame([(1, 10), (2, 20), (3, 30), (4, None)], "account_id long, district_id long")
    loans = spark.createDataFrame(
        [(1, 1, 5.0), (2, 1, 7.0), (3, 2, 6.0), (4, 3, 1.0), (5, 4, 9.0), (6, None, 9.0)],
        "loan_id long, account_id long, amount double",
    )
    assert found(reports.district_loan_rank(loans, accounts)) == {(10, 6.0, 1), (20, 6.0, 1), (30, 1.0, 3)}


def test_cards_count_once_and_without_an_account_in_no_district(spark):
    cards = spark.createDataFrame(
        [(1, 1, "gold"), (1, 1, "gold"), (2, 1, "Gold"), (3, 9, "gold"), (4, None, "gold")],
        "card_id long, disp_id long, type string",
    )
    dispositions = spark.createDataFrame([(1, 5), (1, 5)], "disp_id long, account_id long")
    accounts = spark.createDataFrame([(5, 10), (5, 10)], "account_id long, district_id long")
    assert found(reports.cards_by_district_type(cards, dispositions, accounts)) == {
        (10, "gold", 1), (10, "Gold", 1), (None, "gold", 2),
    }


def test_loans_keep_every_owner_and_stay_without_one(spark):
    loans = spark.createDataFrame([(1, 5), (1, 5), (2, 6), (3, None)], "loan_id long, account_id long")
    dispositions = spark.createDataFrame(
        [(5, 1, "OWNER"), (5, 2, "OWNER"), (5, 3, "DISPONENT"), (6, 1, "owner")],
        "account_id long, client_id long, type string",
    )
    holders = spark.createDataFrame([(1, "F", "1950-01-01"), (1, "F", "1950-01-01")], "client_id long, gender string, birth_date string")
    assert found(reports.loan_owners(loans, dispositions, holders)) == {
        (1, 5, 1, "F", "1950-01-01"), (1, 5, 2, None, None), (2, 6, None, None, None), (3, None, None, None, None),
    }


def test_repeated_accounts_tell_copies_from_conflicts(spark):
    accounts = spark.createDataFrame(
        [(1, None), (1, None), (2, 10), (2, 20), (2, 20), (3, 10), (None, 1), (None, 1)], "account_id long, district_id long"
    )
    assert found(quality.duplicate_accounts(accounts)) == {(1, 2, 1, False), (2, 3, 2, True)}


def test_profiles_count_each_loan_and_owner_once_and_every_posting(spark):
    accounts = spark.createDataFrame([(1, None), (1, 20), (1, 10), (2, None), (None, 5)], "account_id long, district_id long")
    postings = spark.createDataFrame(
        [
            (1, "PRIJEM", 10.0), (1, "PRJIEM", 5.0), (1, "VYDAJ", 3.0), (1, "VYDAJ", 3.0), (1, "VYBER", None),
            (1, "prijem", 7.0), (2, "VYBER", None), (9, "PRIJEM", 1.0), (None, "PRIJEM", 1.0),
        ],
        "account_id long, type string, amount double",
    )
    loans = spark.createDataFrame([(7, 1), (7, 1), (8, 1), (9, None)], "loan_id long, account_id long")
    orders = spark.createDataFrame([(1, 1), (2, 9)], "order_id long, account_id long")
    dispositions = spark.createDataFrame(
        [(1, 1, "OWNER"), (1, 1, "OWNER"), (2, 1, "OWNER"), (3, 1, "owner"), (4, 1, "DISPONENT")],
        "client_id long, account_id long, type string",
    )
    assert found(activity.account_profile(accounts, postings, loans, orders, dispositions)) == {
        (1, 10, 6, 15.0, 6.0, 2, 1, 2), (2, None, 1, None, None, 0, 0, 0),
    }


def test_references_are_null_missing_or_found(spark):
    rows = {
        "districts": ("district_id long", [(1,), (1,), (None,)]),
        "accounts": ("account_id long, district_id long", [(1, 1), (2, 9), (3, None), (3, 1)]),
        "holders": ("client_id long, district_id long", [(1, 1), (2, None)]),
        "dispositions": ("disp_id long, client_id long, account_id long", [(1, 1, 1), (2, 7, None), (None, None, 9)]),
        "cards": ("disp_id long", [(1,), (2,), (3,), (None,)]),
        "loans": ("account_id long", [(1,), (8,), (8,), (None,)]),
        "payment_orders": ("account_id long", []),
        "postings": ("account_id long", [(None,), (None,), (3,)]),
    }
    report = quality.integrity_report({name: spark.createDataFrame(data, schema) for name, (schema, data) in rows.items()})
    assert found(report) == {
        ("accounts.district_id", "districts.district_id", 4, 1, 1),
        ("holders.district_id", "districts.district_id", 2, 1, 0),
        ("dispositions.client_id", "holders.client_id", 3, 1, 1),
        ("dispositions.account_id", "accounts.account_id", 3, 1, 1),
        ("cards.disp_id", "dispositions.disp_id", 4, 1, 1),
        ("loans.account_id", "accounts.account_id", 4, 1, 2),
        ("payment_orders.account_id", "accounts.account_id", 0, 0, 0),
        ("postings.account_id", "accounts.account_id", 3, 2, 0),
    }


def test_only_postings_equal_in_every_column_are_repeats(spark):
    nan = float("nan")
    first = (1, 5, "1995-01-01", "VYDAJ", None, nan, 5.0, None, None, "AB", None)
    second = (2, 5, "1995-01-01", "VYDAJ", "VKLAD", 1.0, 5.0, " ", None, "AB", 7)
    changed = [(*first[:9], "ab", None), (*second[:6], 6.0, *second[7:]), (*second[:7], "", *second[8:])]
    postings = spark.createDataFrame(
        [first, second, *changed, second, first, second],
        "trans_id long, account_id long, date string, type string, operation string, amount double, "
        "balance double, k_symbol string, branch string, bank string, account long",
    )
    repeated = quality.duplicate_postings(postings)
    assert repeated.columns == [*postings.columns, "copies"]
    assert found(repeated.select("trans_id", "balance", "k_symbol", "bank", "copies")) == {
        (1, 5.0, None, "AB", 2), (2, 5.0, " ", "AB", 3),
    }


def test_only_postings_that_may_be_repeated_are_grouped_whole(spark):
    row = (1, 2, "1995-01-01", None, None, 0.0, float("nan"), None, None, None, None)
    rows = [row, (*row[:5], -0.0, *row[6:]), (3, *row[1:])]
    repeated = quality.duplicate_postings(spark.createDataFrame(rows, POSTINGS.schema))
    assert [(x["trans_id"], x["copies"]) for x in repeated.collect()] == [(1, 2)]
    grouped, read = repeated._jdf.queryExecution().optimizedPlan().toString().split("LeftSemi")
    assert "Aggregate [trans_id" in grouped and "Aggregate [row_hash" in read
