"""Access to text corpus tables and tokenizer files."""

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit


@dataclass(frozen=True)
class Corpus:
    """Reader for a folder that stores each table as a ``<name>.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")

    @property
    def documents(self) -> DataFrame:
        """The documents table: ``doc_id, text, lang, source, n_chars``."""
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """Labels for a subset of the documents: ``doc_id, quality, toxic``."""
        return self._read("labels")

    @property
    def pages(self) -> DataFrame:
        """Raw web pages: ``page_id, url, html``."""
        return self._read("pages")


def in_fold(fold: int, num_folds: int, id_col: str = "doc_id") -> Column:
    """Check whether the id hashes to ``fold``, using the CRC-32 of its string form; false if null."""
    return coalesce(crc32(col(id_col).cast("string")) % num_folds == fold, lit(False))


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)
