"""Small helpers for column expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it.

    Inside a lambda over an array, an expression from outside would otherwise
    be computed again for every element.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
