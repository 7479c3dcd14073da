"""Declared schemas of the eight retail-banking tables.

Each table is a fixed, ordered list of typed columns. Loading binds stored
columns to these declarations by position, so the order below is part of the
stored format. Identifiers are 64-bit because production ids carry an entity
prefix (for example 1000000001070) that does not fit in 32 bits. The
``not_null`` flags record what the source system declares; loading never
enforces them (see ``plans.quality.not_null_violations``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()


@dataclass(frozen=True)
class TableSpec:
    """One table: its logical name, delimited-text file name and columns."""

    name: str
    csv_file: str
    columns: tuple[tuple[str, DataType, bool], ...]

    @property
    def schema(self) -> StructType:
        # Spark readers always produce nullable columns, so the declared
        # flag is kept in ``not_null`` instead of the StructType.
        return StructType([StructField(n, t, True) for n, t, _ in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [n for n, _, _ in self.columns]

    @property
    def not_null(self) -> list[str]:
        return [n for n, _, required in self.columns if required]

    def ddl(self) -> str:
        return ", ".join(f"{n} {t.simpleString()}" for n, t, _ in self.columns)


def _spec(name: str, csv_file: str, *columns: tuple[str, DataType, bool]) -> TableSpec:
    return TableSpec(name, csv_file, tuple(columns))


# Column lists in declared order: (name, type, declared not-null).
ACCOUNTS = _spec(
    "accounts", "account.csv",
    ("account_id", BIGINT, True),
    ("district_id", BIGINT, True),
    ("frequency", STRING, True),
    ("date", STRING, True),
)
CARDS = _spec(
    "cards", "card.csv",
    ("card_id", BIGINT, True),
    ("disp_id", BIGINT, True),
    ("type", STRING, True),
    ("issued", STRING, True),
)
HOLDERS = _spec(
    "holders", "client.csv",
    ("client_id", BIGINT, True),
    ("gender", STRING, True),
    ("birth_date", STRING, True),
    ("district_id", BIGINT, True),
)
DISPOSITIONS = _spec(
    "dispositions", "disp.csv",
    ("disp_id", BIGINT, True),
    ("client_id", BIGINT, True),
    ("account_id", BIGINT, True),
    ("type", STRING, True),
)
DISTRICTS = _spec(
    "districts", "district.csv",
    ("district_id", BIGINT, True),
    ("A2", STRING, False),
    ("A3", STRING, False),
    ("A4", INT, False),
    ("A5", INT, False),
    ("A6", INT, False),
    ("A7", INT, False),
    ("A8", INT, False),
    ("A9", INT, False),
    ("A10", DOUBLE, False),
    ("A11", DOUBLE, False),
    ("A12", DOUBLE, False),
    ("A13", DOUBLE, False),
    ("A14", INT, False),
    ("A15", INT, False),
    ("A16", INT, False),
)
LOANS = _spec(
    "loans", "loan.csv",
    ("loan_id", BIGINT, True),
    ("account_id", BIGINT, True),
    ("date", STRING, True),
    ("amount", DOUBLE, True),
    ("duration", INT, True),
    ("payments", DOUBLE, True),
    ("status", STRING, True),
)
PAYMENT_ORDERS = _spec(
    "payment_orders", "order.csv",
    ("order_id", BIGINT, True),
    ("account_id", BIGINT, True),
    ("bank_to", STRING, True),
    ("account_to", BIGINT, True),
    ("amount", DOUBLE, True),
    ("k_symbol", STRING, False),
)
POSTINGS = _spec(
    "postings", "trans.csv",
    ("trans_id", BIGINT, True),
    ("account_id", BIGINT, True),
    ("date", STRING, True),
    ("type", STRING, True),
    ("operation", STRING, False),
    ("amount", DOUBLE, True),
    ("balance", DOUBLE, True),
    ("k_symbol", STRING, False),
    ("branch", STRING, False),
    ("bank", STRING, False),
    ("account", BIGINT, False),
)

# The eight tables a batch run opens, in the order they are reported.
TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (ACCOUNTS, CARDS, HOLDERS, DISPOSITIONS, DISTRICTS, LOANS, PAYMENT_ORDERS, POSTINGS)
}


def spec(name: str) -> TableSpec:
    try:
        return TABLES[name]
    except KeyError:
        raise KeyError(f"unknown table {name!r}; known: {', '.join(TABLES)}") from None
