"""Row-level Column helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def keep_once(value: Column, predicate: Callable[[Column], Column]) -> Column:
    """A generator giving ``value`` once where ``predicate(value)`` holds, else no row.

    A Filter on a computed column is pushed below the Project that computes
    it, and Catalyst then evaluates the expression twice (in the filter and in
    the projection). For costly expressions (cleaning, JSON parsing) the rows
    are filtered inside a one-element explode instead, which evaluates the
    expression once.
    """
    return F.explode(F.filter(F.array(value), predicate))
