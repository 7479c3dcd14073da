"""Typed scans: positional binding, permissive parsing, missing inputs."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from ledgerflow.catalog import ACCOUNTS, LOANS, POSTINGS, TABLES
from ledgerflow.sources.readers import bind_by_position, load_tables, read_csv, read_table


def write_text(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)
    return path


def test_csv_binds_by_position_and_skips_header(spark, workdir):
    path = write_text(workdir, "account.csv", "wrong;names;in;header\n1;10;M;1993-01-01\n2;;W;\n")
    rows = read_csv(spark, path, ACCOUNTS.schema).collect()
    assert [tuple(r) for r in rows] == [(1, 10, "M", "1993-01-01"), (2, None, "W", None)]
    assert read_csv(spark, path, ACCOUNTS.schema).columns == ACCOUNTS.column_names


def test_csv_bad_fields_become_null_and_row_survives(spark, workdir):
    # Made-up loan lines with unreadable numbers, a short line and an extra field.
    text = (
        "loan_id;account_id;date;amount;duration;payments;status\n"
        "1;x;1995-01-01;1,5;12;10;A\n"
        "2;5;1995-01-01;?;2147483648;NaN;B\n"
        "3;6;1995-01-01\n"
        "4;7;1995-01-01;1e3;12;10;C;extra\n"
        "\n"
    )
    path = write_text(workdir, "loan.csv", text)
    rows = {r.loan_id: r for r in read_csv(spark, path, LOANS.schema).collect()}
    assert len(rows) == 4
    assert rows[1].account_id is None and rows[1].amount is None and rows[1].status == "A"
    assert rows[2].amount is None and rows[2].duration is None and rows[2].payments != rows[2].payments
    assert rows[3].amount is None and rows[3].status is None
    assert rows[4].amount == 1000.0 and rows[4].status == "C"


def test_csv_keeps_spaces_and_nulls_empty_fields(spark, workdir):
    header = ";".join(POSTINGS.column_names)
    path = write_text(workdir, "trans.csv", f"{header}\n1;2;d; PRJIEM ;;1.0;2.0; ;;;\n")
    row = read_csv(spark, path, POSTINGS.schema).first()
    assert row.type == " PRJIEM " and row.operation is None and row.k_symbol == " "


def test_bind_by_position_renames_and_converts(spark):
    stored = spark.createDataFrame([(1, "10", "M", "d")], "a int, b string, c string, d string")
    bound = bind_by_position(stored, ACCOUNTS.schema)
    assert bound.schema == ACCOUNTS.schema
    assert tuple(bound.first()) == (1, 10, "M", "d")
    bad = spark.createDataFrame([(1, "x", "M", "d")], "a int, b string, c string, d string")
    assert bind_by_position(bad, ACCOUNTS.schema).first().district_id is None
    with pytest.raises(ValueError):
        bind_by_position(stored.select("a"), ACCOUNTS.schema)


def test_declared_tables_read_with_declared_schema(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    tables = load_tables(spark, root)
    assert list(tables) == list(TABLES)
    for name, df in tables.items():
        assert df.schema == TABLES[name].schema, name


def test_missing_table_fails_the_load(spark, data_dir, workdir):
    root = f"{data_dir}/sf0.001"
    with pytest.raises(AnalysisException):
        load_tables(spark, workdir)
    with pytest.raises(AnalysisException):
        read_table(spark, root, "accounts", fmt="csv")


def test_csv_layout_of_all_tables(spark, data_dir, workdir):
    from ledgerflow.sources.sinks import write_csv_verbatim

    root = f"{data_dir}/sf0.001"
    for name, spec in TABLES.items():
        write_csv_verbatim(read_table(spark, root, name), os.path.join(workdir, spec.csv_file))
    text_tables = load_tables(spark, workdir, fmt="csv")
    for name, df in text_tables.items():
        assert df.schema == TABLES[name].schema
        assert df.count() == read_table(spark, root, name).count(), name
    assert isinstance(text_tables["districts"].schema, StructType)
