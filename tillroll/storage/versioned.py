"""A versioned Parquet table with atomic incremental loads."""

import json
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tillroll.session import shuffle_partitions
from tillroll.storage import files

# Salt buckets per partition. Rebalancing coalesces small buckets and splits large ones.
_WRITERS_PER_PARTITION = 16
# Compaction rewrites a whole partition, so it should run infrequently.
_LOADS_BEFORE_COMPACTION = 64


@dataclass(frozen=True)
class MergeSpec:
    """Per-column SQL aggregates that merge rows by key. Each must support re-aggregation.

    Merged rows that do not satisfy the ``keep`` predicate are dropped.
    """

    keys: list[str]
    aggregates: dict[str, str]
    keep: str = "true"

    def __call__(self, df: DataFrame) -> DataFrame:
        aggregates = (F.expr(sql).alias(name) for name, sql in self.aggregates.items())
        return df.groupBy(*self.keys).agg(*aggregates).filter(self.keep)


class VersionedTable:
    """A table for incremental jobs. An instance sees the snapshot it opened plus its own commits.

    Overwriting Parquet in place corrupts the table if the job fails mid-write. Instead, each load
    is written to a new ``load=<id>`` folder and committed by a manifest under ``_versions``. The
    manifest also stores the job's ``progress``, so data and progress are committed atomically. If a
    concurrent writer commits first, the load fails with `FileExistsError` and can be retried.

    Setting ``fold`` enables merge-on-read: each load stores only its own changes. Partition values
    must be non-null dates or integers. Set ``small_partitions`` if every partition always fits in
    a single file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        small_partitions: bool = False,
        fold: MergeSpec | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.small_partitions = small_partitions
        empty_manifest = {"number": 0, "folders": {}, "progress": {}}
        (self._version,) = self._latest_versions(1) or [empty_manifest]
        stored_spec = self._version.get("fold")
        self.fold = fold or (stored_spec and MergeSpec(**stored_spec))

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return self._version["number"] > 0

    def progress(self) -> dict:
        """Return the progress metadata of the last committed load."""
        return self._version["progress"]

    def partitions(self) -> list[str]:
        """Return the sorted partition values, as they appear in folder names."""
        return sorted(self._version["folders"])

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``."""
        return [
            str(value) for (value,) in df.select(self.partition_by).distinct().collect()
        ]

    def read(
        self,
        partitions: Iterable[str] | None = None,
        narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the given partitions, or the whole table by default.

        ``narrow`` filters rows before they are merged, and must keep or drop all rows of a key.
        """
        return self._folded(narrow(self._scan(self._folders(partitions))))

    def append(
        self, df: DataFrame, progress: dict | None = None, **metrics: Column
    ) -> None:
        """Append ``df`` as a new load folder.

        Partitions that already have 64 folders are also compacted: their rows are read, merged by
        key and rewritten to the new folder. ``metrics`` are aggregates over that folder's rows,
        observed during the write and stored in the progress metadata.
        """
        folders = self._version["folders"]
        to_compact = (
            name for name in folders if len(folders[name]) >= _LOADS_BEFORE_COMPACTION
        )
        if compacted_folders := self._folders(to_compact):
            df = df.unionByName(self._scan(compacted_folders))
        self._commit(self._folded(df), compacted_folders, progress, **metrics)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        progress: dict | None = None,
    ) -> None:
        """Merge ``changes`` into the table with ``merge_fn``; rewrite only affected partitions."""
        affected_partitions = None
        if self.exists():
            affected_partitions = (
                self.partitions_of(changes) if self.partition_by else None
            )
            changes = changes.union(
                self.read(affected_partitions).select(*changes.columns)
            )
        self.replace(merge_fn(changes), affected_partitions, progress)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[str] | None = None,
        progress: dict | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table by default, with ``df``."""
        self._commit(df, self._folders(partitions), progress)

    def drop(self, partitions: Iterable[str]) -> None:
        """Drop partitions in a metadata-only commit, without reading or writing any rows."""
        dropped = set(partitions)
        current = self._version["folders"]
        self._publish(
            folders={key: paths for key, paths in current.items() if key not in dropped}
        )

    def unused_loads(self, versions: int = 1) -> list[str]:
        """List folders not referenced by the latest ``versions``, including in-progress writes.

        Each is either a whole load or a superseded partition of a load that is still in use.
        """
        manifests = self._latest_versions(versions)
        folder_lists = (
            paths for manifest in manifests for paths in manifest["folders"].values()
        )
        referenced = {folder for folders in folder_lists for folder in folders}
        active_loads, unused = {folder.split("/")[0] for folder in referenced}, []
        for load in files.list_names(self.spark, self.path):
            if load.startswith("load=") and load not in active_loads:
                unused.append(load)
            elif load in active_loads and load not in referenced:
                names = files.list_names(self.spark, f"{self.path}/{load}")
                unused += sorted(
                    {f"{load}/{name}" for name in names if "=" in name} - referenced
                )
        return [f"{self.path}/{folder}" for folder in unused]

    def free_own_loads(self, versions: int = 1) -> None:
        """Delete the `unused_loads` written by this run. Call only between loads."""
        for folder in filter(files.is_own_folder, self.unused_loads(versions)):
            files.remove_owned_folder(self.spark, folder)

    def _folded(self, df: DataFrame) -> DataFrame:
        return self.fold(df) if self.fold else df

    def _folders(self, partitions: Iterable[str] | None) -> list[str]:
        folders = self._version["folders"]
        selected = folders if partitions is None else partitions
        return [
            folder for partition in selected for folder in folders.get(partition, [])
        ]

    def _scan(self, folders: list[str]) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"no load of {self.path} has finished")
        schema = StructType.fromJson(self._version["schema"])
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        paths = (f"{self.path}/{folder}" for folder in folders)
        return reader.parquet(*paths).select(*schema.names)

    def _commit(
        self,
        df: DataFrame,
        replaced_folders: list[str],
        progress: dict | None,
        **metrics: Column,
    ) -> None:
        """Write ``df`` as a new load and commit it in place of ``replaced_folders``."""
        replaced = set(replaced_folders)
        previous_manifest = self._version
        folders = {
            partition: [
                folder for folder in partition_folders if folder not in replaced
            ]
            for partition, partition_folders in previous_manifest["folders"].items()
            if not replaced.issuperset(partition_folders)
        }
        load = self._gathered(df) if self.partition_by else df
        observation = Observation()
        if metrics:
            load = load.observe(
                observation, *(expr.alias(name) for name, expr in metrics.items())
            )
        for partition, folder in self._write(load).items():
            folders.setdefault(partition, []).append(folder)
        observed_metrics = observation.get if metrics else {}
        self._publish(
            schema=df.schema.jsonValue(),
            fold=self.fold and asdict(self.fold),
            folders=folders,
            progress=(progress or {}) | observed_metrics,
        )

    def _publish(self, **updates) -> None:
        manifest = {**self._version, **updates, "number": self._version["number"] + 1}
        manifest_path = f"{self.path}/_versions/{manifest['number']:012d}.json"
        files.create_text(self.spark, manifest_path, json.dumps(manifest))
        self._version = manifest

    def _write(self, df: DataFrame) -> dict[str, str]:
        load_path = files.new_owned_folder(f"{self.path}/load=")
        load_name = load_path.rpartition("/")[2]
        if self.partition_by is None:
            df.write.parquet(load_path)
            return {"": load_name}
        df.write.parquet(load_path, partitionBy=self.partition_by)
        names = files.list_owned_partitions(self.spark, load_path)
        return {name.partition("=")[2]: f"{load_name}/{name}" for name in names}

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Repartition before writing to avoid many small files or one huge file per partition."""
        if self.small_partitions:
            return df.repartition(shuffle_partitions(self.spark), self.partition_by)
        salt = pmod(xxhash64(*df.columns), lit(_WRITERS_PER_PARTITION))
        salted_df = df.withColumn("_share", salt)
        return salted_df.hint("rebalance", self.partition_by, "_share").drop("_share")

    def _latest_versions(self, count: int) -> list[dict]:
        folder = f"{self.path}/_versions"
        names = [
            name
            for name in files.list_names(self.spark, folder)
            if name.endswith(".json")
        ]
        return [
            json.loads(files.read_text(self.spark, f"{folder}/{n}"))
            for n in names[-count:]
        ]
