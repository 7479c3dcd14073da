"""Reusable DataFrame operators: recode, existence filters, lookups and group means.

Every operator is lazy and built from Catalyst operators, so the optimizer
prunes columns down to the scans and picks the join strategy from measured
sizes (broadcast for a small side, sort-merge otherwise, with adaptive
splitting of skewed partitions).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import recode


def _as_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def replace_values(df: DataFrame, mapping: Mapping[str, str], columns: Sequence[str]) -> DataFrame:
    """Recode whole cell values through ``mapping``, only in ``columns``.

    Column order and all other columns are unchanged. An unknown column
    raises. Matching is exact and mappings do not chain.
    """
    targets = list(columns)
    missing = [c for c in targets if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in table: {missing}")
    return df.select(
        *[recode(F.col(c), mapping).alias(c) if c in targets else F.col(c) for c in df.columns]
    )


def filter_existing(child: DataFrame, parent: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Keep child rows whose key equals some parent key (a semi join).

    Rows with a null key never match and are dropped; repeated parent keys
    never multiply a child row; repeated child rows stay repeated. The key
    columns come first, followed by the child's other columns in order.
    Only the parent's key columns are read. They are deliberately not
    deduplicated: with the join sitting directly on the two shuffles,
    adaptive execution can split the partition of a hot child key over
    several tasks (an aggregate in between would prevent that), while
    copies of a parent key cost only their sort, as a semi join keeps just
    the first match.
    """
    on = _as_list(keys)
    return child.join(parent.select(*on), on=on, how="left_semi")


def missing_parent(
    child: DataFrame,
    parent: DataFrame,
    key: str,
    reason: str = "reason",
) -> DataFrame:
    """Child rows whose key is null or equals no parent key, with the reason.

    The complement of ``filter_existing``: together they split the child
    exactly. Columns keep the child's order, then ``reason`` is
    ``null_<entity>`` or ``unknown_<entity>`` with the entity taken from the
    key name (``account_id`` gives ``null_account``).
    """
    entity = key[: -len("_id")] if key.endswith("_id") else key
    no_key = F.col(key).isNull()
    columns = [F.col(c) for c in child.columns]
    # Rows without a key need no partner, so they are not shuffled for the join.
    unknown = child.where(~no_key).join(parent.select(key), on=key, how="left_anti")
    return (
        child.where(no_key)
        .select(*columns, F.lit(f"null_{entity}").alias(reason))
        .unionByName(unknown.select(*columns, F.lit(f"unknown_{entity}").alias(reason)))
    )


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    keys: str | Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Left outer equi-join adding ``columns`` of ``dim`` to each fact row.

    Unmatched facts (and facts with a null key) are kept once with null
    looked-up columns. ``dim`` is not deduplicated: a key present in k dim
    rows yields k output rows for each of its facts.
    """
    on = _as_list(keys)
    return fact.join(dim.select(*on, *columns), on=on, how="left")


def distinct_keys(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """The distinct key values; a null key survives as one row."""
    return df.select(*_as_list(keys)).distinct()


def group_avg(df: DataFrame, keys: str | Sequence[str], value: str, alias: str) -> DataFrame:
    """Mean of ``value`` per group, nulls skipped, NaN propagating, unrounded.

    Planned as a partial aggregate before the shuffle and a final one after,
    so a hot group costs one row per task on the wire.
    """
    return df.groupBy(*_as_list(keys)).agg(F.avg(value).alias(alias))
