"""Intermediate tables stored in the shared checkpoint folder to survive executor loss."""

import tempfile
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillroll.storage import files

_FOLDER_BY_DATAFRAME: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(
        files.make_temporary_folder(spark, tempfile.gettempdir(), "tillroll")
    )
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    return files.make_temporary_folder(spark, _shared_root(spark), f"tillroll-{label}")


def scratch_output(spark: SparkSession) -> str:
    """Return a scratch path for job output. The path does not exist yet."""
    return f"{scratch_folder(spark, 'job')}/output"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, truncating its lineage."""
    return materialize_sequentially([df])


def materialize_sequentially(dfs: Sequence[DataFrame]) -> DataFrame:
    """Materialize the union of ``dfs``, writing one DataFrame at a time."""
    spark = dfs[0].sparkSession
    folder = scratch_folder(spark, "table")
    for df in dfs:
        df.write.mode("append").parquet(folder)
    materialized_df = spark.read.schema(dfs[0].schema).parquet(folder)
    _FOLDER_BY_DATAFRAME[materialized_df] = folder
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete the files of tables returned by `materialize`. They must not be read afterwards."""
    for df in tables:
        files.remove_owned_folder(df.sparkSession, _FOLDER_BY_DATAFRAME.pop(df))


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and also return aggregate metrics observed during the write."""
    observation = Observation()
    metric_cols = [expr.alias(name) for name, expr in metrics.items()]
    return materialize(df.observe(observation, *metric_cols)), observation.get
