"""DataFrame operators: recode, existence filters, lookups, distinct keys and group means."""

from ledgerflow.operators.relational import (
    distinct_keys,
    filter_existing,
    group_avg,
    lookup,
    missing_parent,
    replace_values,
)

__all__ = ["distinct_keys", "filter_existing", "group_avg", "lookup", "missing_parent", "replace_values"]
