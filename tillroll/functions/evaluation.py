"""Control over how often Spark evaluates an expression."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so downstream filters and lambdas do not recompute it.

    The optimizer inlines ordinary expressions at each use, but never inlines a generator.
    """
    return explode(array(expr))
