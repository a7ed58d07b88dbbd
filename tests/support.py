"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll import schemas
from tillroll.operators.skew import HOT_KEY_ROWS
from tillroll.storage import files

FIRST_DAY = date(2024, 1, 1)

# Exercise large-data code paths on small tables: disable automatic broadcast joins and shuffle
# partition coalescing, and lower the hot key threshold to a few rows.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "6",
    HOT_KEY_ROWS: "3",
}


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed mid-run."""


@contextmanager
def stopped_before_commit(
    stored: Path, error: type[Exception] = SimulatedJobFailure
) -> Iterator[None]:
    """Inject a failure after a load into ``stored`` writes its rows but before it commits."""
    original_create_text = files.create_text

    def fail_on_commit(spark: SparkSession, path: str, text: str) -> None:
        if Path(path).parents[1] == stored:
            raise SimulatedJobFailure("stopped on purpose")
        original_create_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        error, match="stopped on purpose"
    ):
        patch.setattr(files, "create_text", fail_on_commit)
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def read_report_lines(report_dir: str | Path) -> list[str]:
    """Read the lines of a report's part files in file name order."""
    part_files = sorted(Path(report_dir).glob("part-*"))
    return [
        line
        for path in part_files
        for line in path.read_text(encoding="utf-8").splitlines()
    ]


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
    return connection


def to_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    """Convert rows to an Arrow table. Timestamps, dates and decimals may be given as strings."""
    parsers = {
        "timestamp_ntz": datetime.fromisoformat,
        "date": date.fromisoformat,
        "decimal": Decimal,
    }

    def parse(value, dtype: str):
        return (
            parsers[dtype](value)
            if isinstance(value, str) and dtype in parsers
            else value
        )

    records = [
        {
            field.name: parse(value, field.dataType.typeName())
            for field, value in zip(schema, row)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame via Arrow, so no Python workers are needed."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(schema, rows), schema)


def activity(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build activity events from ``user, type, product, time`` rows, all with one file date."""
    return table(
        spark, schemas.ACTIVITY, [(n, *row, FIRST_DAY) for n, row in enumerate(rows)]
    )


def transactions(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build transactions from ``user, category, product, quantity, revenue, time`` rows."""
    return table(
        spark,
        schemas.TRANSACTIONS,
        [(n, *row, FIRST_DAY) for n, row in enumerate(rows)],
    )


def catalog(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build catalog entries, in order, from ``product, name, category, price, file date`` rows."""
    return table(spark, schemas.CATALOG, [(n, *row) for n, row in enumerate(rows)])


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as sorted tuples, comparing doubles last so rounding cannot affect the order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            () if value is None or isinstance(value, float) else (value,)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for doubles."""

    def values_equal(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, sql: str, data_dir: str | Path
) -> None:
    """Assert that a result's columns, types and rows match the output of ``sql`` in DuckDB."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert [(column.name, column.type) for column in actual.schema] == [
        (column.name, column.type) for column in expected.schema
    ], f"{actual.schema} != {expected.schema}"
    assert_same_rows(actual, expected)
