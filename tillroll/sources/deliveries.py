"""Split ingested tables by delivery date to replay them as incremental loads."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def delivery_dates(*tables: DataFrame) -> list[str]:
    """Return sorted, distinct ``file_date`` strings. At most one per day, so safe to collect."""
    dates_df = reduce(DataFrame.union, (df.select("file_date") for df in tables))
    return sorted(row.file_date.isoformat() for row in dates_df.distinct().collect())


def split_into_loads(*tables: DataFrame, loads: int = 2) -> Iterator[list[DataFrame]]:
    """Split the tables into loads covering consecutive ``file_date`` ranges, oldest first."""
    all_dates = delivery_dates(*tables)
    if not all_dates:
        yield list(tables)
    for index in range(loads):
        dates = all_dates[
            index * len(all_dates) // loads : (index + 1) * len(all_dates) // loads
        ]
        if dates:
            yield [
                df.filter(col("file_date").between(dates[0], dates[-1]))
                for df in tables
            ]
