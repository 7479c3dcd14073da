"""Every job compared with its reference SQL over the same tables (DuckDB)."""

from __future__ import annotations

import math

import pytest

from ledgerflow.catalog import POSTINGS
from ledgerflow.plans import activity, cleaning, counterparties, loan_history, quality, reports, runs, unusual
from ledgerflow.session import scratch_folder
from ledgerflow.sources.readers import read_csv, read_table
from ledgerflow.sources.sinks import write_csv_verbatim
from oracle import diff, duck, sql_rows

CASES = {
    runs.scan_accounts: "SELECT * FROM accounts",
    runs.scan_cards: "SELECT * FROM cards",
    runs.scan_holders: "SELECT * FROM holders",
    runs.scan_dispositions: "SELECT * FROM dispositions",
    runs.scan_districts: "SELECT * FROM districts",
    runs.scan_loans: "SELECT * FROM loans",
    runs.scan_payment_orders: "SELECT * FROM payment_orders",
    runs.scan_postings: "SELECT * FROM postings",
    runs.load_tables_counts: quality.LOAD_TABLES_SQL,
    runs.uri_roots: "SELECT * FROM accounts",
    runs.parquet_sink: "SELECT * FROM postings",
    runs.csv_sink: runs.CSV_SINK_SQL,
    runs.overwrite_rerun: "SELECT * FROM loans WHERE status = 'C'",
    runs.project: "SELECT loan_id, account_id, amount FROM loans",
    runs.replace_values: cleaning.REPLACE_VALUES_SQL,
    runs.distinct_keys: "SELECT DISTINCT account_id FROM accounts",
    runs.filter_existing: cleaning.FILTER_EXISTING_SQL,
    runs.left_lookup: reports.LEFT_LOOKUP_SQL,
    runs.group_avg: reports.GROUP_AVG_SQL,
    runs.sort_global: "SELECT district_id, account_id FROM accounts",
    runs.clean_transactions: cleaning.CLEAN_TRANSACTIONS_SQL,
    runs.orphan_transactions: cleaning.ORPHAN_TRANSACTIONS_SQL,
    runs.orphan_loans: cleaning.ORPHAN_LOANS_SQL,
    runs.clean_payment_orders: cleaning.CLEAN_PAYMENT_ORDERS_SQL,
    runs.clean_dispositions: cleaning.CLEAN_DISPOSITIONS_SQL,
    runs.clean_cards: cleaning.CLEAN_CARDS_SQL,
    runs.avg_loan_by_district: reports.AVG_LOAN_BY_DISTRICT_SQL,
    runs.avg_loan_by_district_named: reports.AVG_LOAN_BY_DISTRICT_NAMED_SQL,
    runs.avg_loan_by_district_status: reports.AVG_LOAN_BY_DISTRICT_STATUS_SQL,
    runs.avg_loan_by_region: reports.AVG_LOAN_BY_REGION_SQL,
    runs.avg_order_by_district: reports.AVG_ORDER_BY_DISTRICT_SQL,
    runs.district_loan_rank: reports.DISTRICT_LOAN_RANK_SQL,
    runs.accounts_per_district: reports.ACCOUNTS_PER_DISTRICT_SQL,
    runs.holders_per_district: reports.HOLDERS_PER_DISTRICT_SQL,
    runs.cards_by_district_type: reports.CARDS_BY_DISTRICT_TYPE_SQL,
    runs.loan_owners: reports.LOAN_OWNERS_SQL,
    runs.avg_transaction_by_account: activity.AVG_TRANSACTION_BY_ACCOUNT_SQL,
    runs.top_accounts_by_volume: activity.TOP_ACCOUNTS_BY_VOLUME_SQL,
    runs.latest_balance_per_account: activity.LATEST_BALANCE_PER_ACCOUNT_SQL,
    runs.monthly_volume_by_type: activity.MONTHLY_VOLUME_BY_TYPE_SQL,
    runs.counterparty_bank_totals: activity.COUNTERPARTY_BANK_TOTALS_SQL,
    runs.account_profile: activity.ACCOUNT_PROFILE_SQL,
    runs.transaction_type_counts: activity.TRANSACTION_TYPE_COUNTS_SQL,
    runs.order_totals_by_symbol: activity.ORDER_TOTALS_BY_SYMBOL_SQL,
    runs.integrity_report: quality.INTEGRITY_REPORT_SQL,
    runs.not_null_violations: quality.NOT_NULL_VIOLATIONS_SQL,
    runs.duplicate_accounts: quality.DUPLICATE_ACCOUNTS_SQL,
    runs.duplicate_postings: quality.DUPLICATE_POSTINGS_SQL,
    runs.etl_job: reports.AVG_LOAN_BY_DISTRICT_SQL,
    runs.etl_rerun: cleaning.CLEAN_TRANSACTIONS_SQL,
    runs.write_cleaned_transactions: cleaning.CLEAN_TRANSACTIONS_SQL,
    runs.write_loan_report: reports.AVG_LOAN_BY_DISTRICT_SQL,
    runs.orphan_payment_orders: cleaning.ORPHAN_PAYMENT_ORDERS_SQL,
    runs.month_end_balances: activity.MONTH_END_BALANCES_SQL,
    runs.district_activity: activity.DISTRICT_ACTIVITY_SQL,
    runs.entry_loan_status: loan_history.ENTRY_LOAN_STATUS_SQL,
    runs.arrears_survival: loan_history.ARREARS_SURVIVAL_SQL,
    runs.recurring_payments: counterparties.RECURRING_PAYMENTS_SQL,
    runs.unusual_postings: unusual.UNUSUAL_POSTINGS_SQL,
}

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def connections(data_dir):
    return {scale: duck(f"{data_dir}/{scale}") for scale in SCALES}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job", list(CASES), ids=lambda job: job.__name__)
def test_job_matches_sql(spark, data_dir, connections, scale, job):
    df = job(spark, f"{data_dir}/{scale}")
    assert diff(df, connections[scale], CASES[job]) is None


@pytest.mark.parametrize("scale", SCALES)
def test_text_scan_round_trip(spark, data_dir, connections, scale):
    root = f"{data_dir}/{scale}"
    folder = scratch_folder(spark, "text-scan")
    write_csv_verbatim(read_table(spark, root, "postings"), folder)
    df = read_csv(spark, folder, POSTINGS.schema)
    nullif = {c: f"NULLIF({c}, '') AS {c}" for c in ("date", "type", "operation", "k_symbol", "branch", "bank")}
    sql = "SELECT " + ", ".join(nullif.get(c, c) for c in POSTINGS.column_names) + " FROM postings"
    assert diff(df, connections[scale], sql) is None


@pytest.mark.parametrize("scale", SCALES)
def test_sorted_outputs_are_in_district_order(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    for df in (runs.sort_global(spark, root), runs.avg_loan_by_district(spark, root)):
        keys = [r.district_id for r in df.collect()]
        assert keys == sorted(keys, key=lambda k: (k is not None, k if k is not None else 0))
        assert keys.count(None) <= len(keys)


@pytest.mark.parametrize("scale", SCALES)
def test_quantiles_fall_in_the_rank_window(spark, data_dir, connections, scale):
    df = runs.approx_loan_quantiles_by_district(spark, f"{data_dir}/{scale}")
    _, pairs = sql_rows(
        connections[scale],
        "SELECT a.district_id, l.amount FROM loans l LEFT JOIN accounts a ON l.account_id = a.account_id",
    )
    groups: dict = {}
    for district, amount in pairs:
        groups.setdefault(district, [])
        if amount is not None and not math.isnan(amount):
            groups[district].append(amount)
    got = {r.district_id: r for r in df.collect()}
    assert set(got) == set(groups)
    for district, amounts in groups.items():
        amounts.sort()
        n = len(amounts)
        row = got[district]
        assert row.loans == n
        if n == 0:
            assert row.median is None and row.p90 is None
            continue
        for q, value in ((0.5, row.median), (0.9, row.p90)):
            target, slack = math.ceil(q * n), math.ceil(0.01 * n)
            window = amounts[max(target - slack, 1) - 1 : min(target + slack, n)]
            assert value in window, (district, q, value)


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_estimate_within_five_percent(spark, data_dir, connections, scale):
    df = runs.approx_distinct_accounts_by_district(spark, f"{data_dir}/{scale}")
    _, exact = sql_rows(
        connections[scale],
        """SELECT a.district_id, count(DISTINCT a.account_id) FROM accounts a
           WHERE a.account_id IN (SELECT account_id FROM postings) GROUP BY a.district_id""",
    )
    got = {r.district_id: r.active_accounts for r in df.collect()}
    assert set(got) == {d for d, _ in exact}
    for district, count in exact:
        assert abs(got[district] - count) <= 0.05 * count
