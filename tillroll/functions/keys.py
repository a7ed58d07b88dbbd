"""Expressions on ids and other key columns."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, pmod, shiftright

_ID_RANGE_BITS = 28
_ID_BUCKETS = 1024


def all_not_null(*col_names: str) -> Column:
    """Check that all given columns are non-null, in a form that allows Parquet filter pushdown."""
    return reduce(operator.and_, (col(col_name).isNotNull() for col_name in col_names))


def id_bucket(col_name: str) -> Column:
    """Map an integer id to one of 1,024 storage partitions, round-robin by 268-million-id range.

    Ids are mostly sequential, so an incoming batch touches only a few of these buckets, whereas it
    would touch every hash bucket. Sparse ids still produce at most 1,024 partitions.
    """
    return pmod(shiftright(col_name, _ID_RANGE_BITS), lit(_ID_BUCKETS)).cast("int")
