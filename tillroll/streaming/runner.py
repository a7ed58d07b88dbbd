"""Run streaming jobs with exactly-once semantics and replay static tables through them."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.errors import BadInputError
from tillroll.session import session_settings, run_concurrently
from tillroll.sources.arrivals import stream_table
from tillroll.sources.deliveries import split_into_loads
from tillroll.storage import files
from tillroll.storage.scratch import scratch_folder, scratch_output
from tillroll.storage.versioned import VersionedTable

# State grows with the data, so keep it on disk and upload only the changelog for each batch.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Keeping one writer open per output partition lets a task skip sorting its rows.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}
# Readers of an output table have this many batches to finish before their files are deleted.
_RETAINED_VERSIONS = 10
_CHECKPOINT_FOLDER = "_checkpoint"


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query, with a ``result`` callable that reads its output.

    The checkpoint is stored inside the output folder, so that the two are kept or moved together.
    ``settings`` apply only to this query.
    """

    spark: SparkSession
    writer: DataStreamWriter
    output: str
    result: Callable[[], DataFrame]
    settings: Mapping[str, str]

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start with trigger interval ``every`` (e.g. ``"1 minute"``), or ``availableNow`` if unset."""
        checkpoint = f"{self.output}/{_CHECKPOINT_FOLDER}"
        sink_log = f"{self.output}/_spark_metadata"
        if files.list_names(self.spark, sink_log) and not files.exists(
            self.spark, checkpoint
        ):
            raise BadInputError(
                f"{self.output} holds rows, but not the checkpoint that wrote them"
            )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer.trigger(**trigger)
        with session_settings(self.spark, self.settings):
            return writer.start(checkpointLocation=checkpoint)

    def catch_up(self) -> DataFrame:
        """Process all new data since the last run, stop, and return the stored result."""
        self.start().awaitTermination()
        return self.result()


def build_update_job(
    stream_df: DataFrame,
    table: VersionedTable,
    process_batch: Callable[[DataFrame, dict], None],
    is_aggregate: bool = False,
    hidden: Sequence[str] = (),
) -> StreamJob:
    """Build a job that calls ``process_batch(batch_df, progress)`` for each micro-batch.

    The callback must commit ``progress`` to ``table``: Spark may rerun the last batch after a
    restart, and the committed progress determines whether to skip it. For an aggregation, a batch
    contains the changed rows and there is one state store per shuffle partition. The result
    excludes the partition column and the ``hidden`` columns.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata = files.read_text(
            table.spark, f"{table.path}/{_CHECKPOINT_FOLDER}/metadata"
        )
        progress = {"stream": json.loads(metadata)["id"], "batch": batch_id}
        if (
            not apply_once(table, progress, partial(process_batch, batch_df, progress))
            and is_aggregate
        ):
            # A skipped batch must still be evaluated to update the aggregation state.
            batch_df.write.format("noop").mode("append").save()

    def read_result() -> DataFrame:
        return table.read().drop(*filter(None, [table.partition_by, *hidden]))

    writer = stream_df.writeStream.outputMode("update").foreachBatch(on_batch)
    settings = _ROCKSDB_STATE_STORE_CONF if is_aggregate else {}
    return StreamJob(table.spark, writer, table.path, read_result, settings)


def build_append_job(stream_df: DataFrame, output: str, partition_by: str) -> StreamJob:
    """Build a job that uses Spark's file sink to append to a Parquet table with few partitions."""
    spark = stream_df.sparkSession
    writer = (
        stream_df.writeStream.format("parquet")
        .option("path", output)
        .partitionBy(partition_by)
    )
    reader = spark.read.schema(stream_df.schema)
    return StreamJob(
        spark, writer, output, lambda: reader.parquet(output), _CONCURRENT_WRITERS_CONF
    )


def apply_once(
    table: VersionedTable, progress: dict, commit: Callable[[], None]
) -> bool:
    """Call ``commit`` unless this batch is already committed, and return whether it was called.

    Batch IDs are only meaningful within one checkpoint. A reset, unrelated or stale checkpoint
    raises ``BadInputError``, since its batches would be silently skipped or duplicated.
    """
    committed = {"stream": progress["stream"], "batch": -1, **table.progress()}
    if committed["stream"] != progress["stream"] or progress["batch"] - committed[
        "batch"
    ] not in (0, 1):
        raise BadInputError(
            f"{table.path} was not written with this checkpoint: it is at {committed}"
        )
    if committed["batch"] == progress["batch"]:
        return False
    commit()
    table.free_own_loads(_RETAINED_VERSIONS)
    return True


def replay(
    build_job: Callable[..., StreamJob], *tables: DataFrame, loads: int = 2
) -> DataFrame:
    """Replay ``tables`` as incremental loads and return the final result.

    The job is created by ``build_job(*streams, output)`` and restarted for each load.
    """
    spark = tables[0].sparkSession
    landing_dirs = [scratch_folder(spark, "landing") for _ in tables]
    streams = [
        stream_table(spark, path, table.schema)
        for path, table in zip(landing_dirs, tables)
    ]
    job = build_job(*streams, scratch_output(spark))
    for load in split_into_loads(*tables, loads=loads):
        writers = (df.write.mode("append").parquet for df in load)
        run_concurrently(spark, *map(partial, writers, landing_dirs))
        job.start().awaitTermination()
    return job.result()
