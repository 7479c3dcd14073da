"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

from ledgerflow.catalog import TABLES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table under ``root``."""
    con = duckdb.connect()
    for name in (*TABLES, "ledger", "loan_statuses"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(value: object) -> object:
    if value is None:
        return None
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        value = value.item()
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def _sort_key(row: tuple) -> tuple:
    # Floats are ordered by a coarse rounding so that rows differing only in
    # the last bits of a sum still line up.
    return tuple(
        (0, "") if v is None
        else (1, float(f"{v:.6g}")) if isinstance(v, float)
        else (2, str(v))
        for v in row
    )


def _same(a: object, b: object, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def normalize(rows: list[tuple]) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_sort_key)


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    return names, [tuple(r) for r in result.fetchall()]


def diff(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-9) -> str | None:
    """None when the rows and column names agree as multisets; else a short description."""
    names, expected = sql_rows(con, sql)
    if [n.lower() for n in names] != [c.lower() for c in df.columns]:
        return f"columns differ: spark {df.columns} vs sql {names}"
    got = normalize(spark_rows(df))
    want = normalize(expected)
    if len(got) != len(want):
        extra = Counter(got) - Counter(want)
        missing = Counter(want) - Counter(got)
        return (
            f"row counts differ: spark {len(got)} vs sql {len(want)}; "
            f"only in spark {list(extra.items())[:3]}; only in sql {list(missing.items())[:3]}"
        )
    for g, w in zip(got, want):
        if len(g) != len(w) or not all(_same(a, b, rel) for a, b in zip(g, w)):
            return f"rows differ: spark {g} vs sql {w}"
    return None
