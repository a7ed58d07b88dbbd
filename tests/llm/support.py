"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

WORD = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two joined words\x1c and\x85 É́ İstanbul ΟΔΟΣ",
    "日本語のテキスト 😀😀 don't  I'LL 12345\n\n\n  end  ",
    "a" * 3000,
    "so " * 700,
    "nul\x00byte <|endoftext|> ́accent",
]


def generate_random_words(seed: int, count: int, vocabulary: int = 50_000) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    return table(spark, "doc_id long, text string", rows)


def create_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return documents(spark, enumerate(texts))


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns, plus some that expose name collision or quoting bugs, set to "mine"."""
    extra_columns = ("_work0", "_WORK1", "a.b", "row", "key", *names)
    return df.select("*", *(lit("mine").alias(name) for name in extra_columns))


def collect_sorted_dicts(df: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect rows as dictionaries sorted by ``key``, nulls last."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: (row[key] is None, row[key] or 0)
    )


def extra_columns_preserved(row: dict, *names: str) -> bool:
    """Return whether the columns added by `with_extra_columns` are unchanged."""
    return all(
        row[name] == "mine"
        for name in ("_work0", "_WORK1", "a.b", "row", "key", *names)
    )


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    """Compute a text's word shingles in pure Python, as a reference implementation."""
    words = WORD.findall((text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, 1 if words else 0))
    return {tuple(words[start : start + width]) for start in starts}
