"""Readers for a shop's ingested Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.errors import BadInputError
from tillroll.schemas import TABLES


@dataclass(frozen=True)
class Shop:
    """A shop's tables, each stored under ``folder`` as a ``<name>.parquet`` file or folder."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.folder}/{table_name}.parquet"

    def _read(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[table_name]).parquet(self.path(table_name))

    @property
    def activity(self) -> DataFrame:
        """One row per activity event, as delivered."""
        return self._read("user_activity")

    @property
    def transactions(self) -> DataFrame:
        """One row per sale of one product, as delivered."""
        return self._read("shop_transactions")

    @property
    def catalog(self) -> DataFrame:
        """One row per catalog entry; the highest ``entry_id`` is a product's current version."""
        return self._read("product_catalog")

    @property
    def activity_lines(self) -> DataFrame:
        """The archive of raw activity files, one row per line."""
        return self._read("activity_lines")

    @property
    def transaction_lines(self) -> DataFrame:
        """The archive of raw transaction files, one row per line."""
        return self._read("transaction_lines")

    @property
    def product_lines(self) -> DataFrame:
        """The archive of raw catalog files, one row per line."""
        return self._read("product_lines")


def read_validated_table(
    spark: SparkSession, path: str, expected_schema: StructType
) -> DataFrame:
    """Read a Parquet table, raising `BadInputError` on missing columns or type mismatches."""
    df = spark.read.parquet(path)
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString() for field in expected_schema
    }
    mismatches = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise BadInputError(f"{path}: {'; '.join(mismatches)}")
    return df
