"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus directory. All stages but the last preserve the input columns, including
any extra ones, and empty input produces empty output. Each result is written as Parquet to the
shared checkpoint directory and read back, so losing an executor recomputes at most part of a stage.

The stages share executors, and the joins use most of their heap. Stages whose output plan runs
Python code therefore also lower the session's Arrow batch size limit.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tillroll.llm.batches import use_small_batches
from tillroll.llm.corpus import Corpus
from tillroll.llm.groups import materialize_and_clean_shuffle
from tillroll.llm.jaccard import drop_near_duplicates
from tillroll.llm.languages import filter_by_language_score, train_language_model
from tillroll.llm.packing import build_packing_plan
from tillroll.llm.repeats import deduplicate_substrings
from tillroll.llm.toxicity import drop_toxic, train_toxicity_model
from tillroll.storage.scratch import release


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus's ``labels``.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. If there are no
    labels, all rows are kept.
    """
    use_small_batches(spark)
    return drop_toxic(docs, train_toxicity_model(docs, Corpus(spark, sf_dir).labels))


def reject_unknown_language(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or are not mainly in a corpus language.

    A null ``lang`` only excludes a row from training. Duplicate rows are kept or dropped together.
    """
    use_small_batches(spark)
    return filter_by_language_score(docs, train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID per group.

    Null IDs sort last. Null and blank texts belong to no group and are dropped only if the row
    itself is a duplicate.
    """
    return drop_near_duplicates(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines and passages that appear in an earlier document, and recompute ``n_chars``.

    Documents that lose all their words are dropped. Null and empty texts are left unchanged, and
    duplicate rows get identical edits.
    """
    use_small_batches(spark)
    deduped = deduplicate_substrings(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    retained = deduped.filter((col("removed_chars") == 0) | col("text").rlike(r"\S"))
    length = F.length("text").cast("long")
    row = col("row").withField("text", col("text")).withField("n_chars", length)
    return retained.select(row.alias("row")).select("row.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's chunks into 2,048-token sequences. A null text yields only the EOS token."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("language_id", reject_unknown_language),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_text),
    ("sequence_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's ``documents``, releasing each checkpoint once consumed."""
    source = docs = Corpus(spark, sf_dir).documents
    for _, stage in STAGES:
        previous = docs
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
        if previous is not source:
            release(previous)
    return docs
