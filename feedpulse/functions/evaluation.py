"""Helpers to avoid re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(value: Column) -> Column:
    """Wrap an expression in a single-row generator so that it is evaluated only once.

    Predicate pushdown inlines a column's expression into every filter on that column, which would
    parse the same text repeatedly. Spark never pushes a filter below a generator it depends on.
    """
    return explode(array(value))
