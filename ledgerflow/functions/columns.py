"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they run inside whole-stage code generation with no Python per row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one misspelt transaction type in the source data and its correction.
TYPE_FIXES: dict[str, str] = {"PRJIEM": "PRIJEM"}

# Transaction directions as stored after correction: credits and debits.
CREDIT_TYPES = ("PRIJEM",)
DEBIT_TYPES = ("VYDAJ", "VYBER")

# Four digits, hyphen, two digits, hyphen, two digits.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def recode(column: Column | str, mapping: Mapping[str, str]) -> Column:
    """Whole-value recode: a cell equal to a key becomes its value.

    Matching is exact (case, spaces and Unicode matter), mappings do not
    chain because every branch tests the original value, and null stays
    null.
    """
    source = F.col(column) if isinstance(column, str) else column
    if not mapping:
        return source
    expr = None
    for old, new in mapping.items():
        test = source == F.lit(old)
        expr = F.when(test, F.lit(new)) if expr is None else expr.when(test, F.lit(new))
    return expr.otherwise(source)


def fixed_type(column: Column | str = "type") -> Column:
    """The transaction type after the spelling fix."""
    return recode(column, TYPE_FIXES)


def is_iso_day(column: Column | str) -> Column:
    """True when the string is exactly ``YYYY-MM-DD``; null for null input."""
    source = F.col(column) if isinstance(column, str) else column
    return source.rlike(ISO_DAY_PATTERN)


def iso_month(column: Column | str) -> Column:
    """``YYYY-MM`` of an exact ``YYYY-MM-DD`` string, else null."""
    source = F.col(column) if isinstance(column, str) else column
    return F.when(is_iso_day(source), F.substring(source, 1, 7))


def any_day(column: Column | str) -> Column:
    """The date in a ``YYYY-MM-DD``, ``YYMMDD`` (19YY) or ``DD.MM.YYYY`` string, else null."""
    source = F.col(column) if isinstance(column, str) else column
    short = F.regexp_replace(source, r"^([0-9]{2})([0-9]{2})([0-9]{2})\z", "19$1-$2-$3")
    iso = F.regexp_replace(short, r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4})\z", "$3-$2-$1")
    return F.when(is_iso_day(iso), iso.try_cast("date"))


# The same in SQL (DuckDB dialect), for the reference queries; to be formatted with a column.
ANY_DAY_SQL = """TRY_CAST(CASE
    WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN {0}
    WHEN regexp_full_match({0}, '[0-9]{{6}}') THEN '19' || {0}[1:2] || '-' || {0}[3:4] || '-' || {0}[5:6]
    WHEN regexp_full_match({0}, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}}') THEN {0}[7:10] || '-' || {0}[4:5] || '-' || {0}[1:2]
END AS DATE)"""


def is_number(column: Column | str) -> Column:
    """Neither null nor NaN."""
    source = F.col(column) if isinstance(column, str) else column
    return source.isNotNull() & ~F.isnan(source)


def count_where(condition: Column) -> Column:
    """Number of rows for which ``condition`` is true (0, never null)."""
    return F.count(F.when(condition, F.lit(1)))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum of ``value`` over rows meeting ``condition``.

    Nulls are skipped, a NaN makes the sum NaN, and it is null when no
    non-null value contributes.
    """
    source = F.col(value) if isinstance(value, str) else value
    return F.sum(F.when(condition, source))
