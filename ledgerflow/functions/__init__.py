"""Built-in column expressions: value recodes, date-shape tests, conditional counts and sums."""

from ledgerflow.functions.columns import (
    CREDIT_TYPES,
    DEBIT_TYPES,
    ISO_DAY_PATTERN,
    TYPE_FIXES,
    any_day,
    count_where,
    fixed_type,
    is_iso_day,
    is_number,
    iso_month,
    recode,
    sum_where,
)

__all__ = [
    "CREDIT_TYPES",
    "DEBIT_TYPES",
    "ISO_DAY_PATTERN",
    "TYPE_FIXES",
    "any_day",
    "count_where",
    "fixed_type",
    "is_iso_day",
    "is_number",
    "iso_month",
    "recode",
    "sum_where",
]
