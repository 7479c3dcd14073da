"""Typed scans of the banking tables.

Two stored layouts are supported under any Hadoop-compatible root
(``file://``, ``s3a://``, ``abfss://``, ``gs://`` or a plain path):

* ``parquet``: ``<root>/<table>.parquet``, a file or a folder of part files.
* ``csv``: ``<root>/<file>`` with ``;`` between fields and a header line,
  using each table's delimited-text file name (``account.csv`` and so on).

Both bind stored columns to the declared schema by position: the n-th stored
column becomes the n-th declared column whatever it is called. Scans are lazy
and keep Parquet column pruning and filter pushdown intact, because binding is
a plain projection.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.catalog import TABLES, TableSpec, spec

FORMATS = ("parquet", "csv")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sep: str = ";",
    header: bool = True,
) -> DataFrame:
    """Read delimited text against ``schema``, binding fields by position.

    The header line, when present, is skipped and its names are ignored.
    Parsing is permissive: a field that does not parse as its declared type
    becomes null and the rest of the row survives; short lines are padded
    with nulls and extra fields are dropped. Empty fields are null; strings
    are not trimmed.
    """
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", header)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .csv(path)
    )


def bind_by_position(df: DataFrame, schema: StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename and type the columns of ``df`` to ``schema`` by position.

    Columns whose stored type already matches pass through untouched (no
    cast in the plan). Others are converted with ``try_cast``, so a stored
    value that does not fit the declared type becomes null instead of
    failing the whole scan, as a permissive text read would. ``keep`` names
    trailing columns of ``df`` that are not data (for example the arrival
    position) and are passed through after the declared ones.
    """
    width = len(df.columns) - len(keep)
    if width != len(schema.fields):
        raise ValueError(
            f"stored table has {width} columns, declared schema has "
            f"{len(schema.fields)}: {df.columns} vs {schema.fieldNames()}"
        )
    positional = df.toDF(*[f"_c{i}" for i in range(width)], *keep)
    stored = positional.schema.fields
    projected = []
    for i, (have, want) in enumerate(zip(stored, schema.fields)):
        column = F.col(f"_c{i}")
        if have.dataType != want.dataType:
            column = column.try_cast(want.dataType)
        projected.append(column.alias(want.name))
    return positional.select(*projected, *keep)


def as_uri(root: str) -> str:
    """``root`` with an explicit scheme; a bare path becomes a ``file://`` URI."""
    if re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:", root):
        return root
    return "file://" + os.path.abspath(root)


def table_path(root: str, table: TableSpec, fmt: str = "parquet") -> str:
    root = root.rstrip("/")
    if fmt == "parquet":
        return f"{root}/{table.name}.parquet"
    if fmt == "csv":
        return f"{root}/{table.csv_file}"
    raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Open one declared table under ``root``; fails at once if it is missing."""
    table = spec(name)
    path = table_path(root, table, fmt)
    if fmt == "csv":
        return read_csv(spark, path, table.schema)
    return bind_by_position(spark.read.parquet(path), table.schema)


def read_arrivals(spark: SparkSession, root: str, name: str, load: Column | None = None) -> DataFrame:
    """A Parquet table bound to its schema, plus ``arrival``: the order rows were received.

    ``arrival`` is (load, part-file name, row position in the file). ``load``
    is what orders the loads that a table was filled by, such as a part of
    ``_metadata.file_path``; by default the table is one load. Part files of a
    load are in row order by name, while their times follow the tasks that
    happened to end first.
    """
    table = spec(name)
    raw = spark.read.parquet(table_path(root, table))
    arrival = F.struct(
        (F.lit(0) if load is None else load).alias("load"),
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )
    with_arrival = raw.select(*[raw[c] for c in raw.columns], arrival.alias("arrival"))
    return bind_by_position(with_arrival, table.schema, ("arrival",))


def load_tables(
    spark: SparkSession,
    root: str,
    names: Iterable[str] | None = None,
    fmt: str = "parquet",
) -> dict[str, DataFrame]:
    """Open the named tables (all eight by default) under one root.

    Every path is resolved before anything is returned, so a missing table
    fails the whole load. No rows are read here.
    """
    wanted = list(names) if names is not None else list(TABLES)
    return {name: read_table(spark, root, name, fmt) for name in wanted}
