"""Helpers to avoid repeated evaluation of an expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so it is evaluated once per row, regardless of downstream filters.

    Predicate pushdown inlines a projected expression into each filter, which repeats an expensive
    parse for every condition. A single-element generator is not inlined. Filters on other columns
    are still pushed down to the scan. Use this as a top-level expression in a projection.
    """
    return F.explode(F.array(expr))
