"""Incremental Parquet tables with idempotent batch writes.

The latest version's metadata (``note``) lists all directories in the table, so readers do not need
to load metadata from earlier versions.
"""

from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickodds.sources.buckets import BUCKET_COLUMN, bucket_by_keys, filter_by_keys
from clickodds.sources.folders import OutputFolder, Version

BatchName = int | str


class BatchTable:
    """Base class for tables that commit one version per batch.

    Integer batch IDs must be increasing; named batches can arrive in any order.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = OutputFolder(spark, root)

    def last_note(self) -> dict[str, Any]:
        """Return the latest batch's metadata, or an empty dict if there are no batches."""
        return next((version.note for version in self.folder.newest_first()), {})

    def is_empty(self) -> bool:
        return not self.last_note()

    def has(self, batch: BatchName) -> bool:
        committed = (version.note["batch"] for version in self.folder.newest_first())
        return (
            next(committed, -1) >= batch
            if isinstance(batch, int)
            else batch in committed
        )

    def _write(self, rows: DataFrame, batch: BatchName, **metadata: Any) -> None:
        with self.folder.publish(
            batch=batch, schema=rows.schema.jsonValue(), **metadata
        ) as version:
            rows.write.parquet(version / "rows")
            version.note["parts"] = self._parts_with(
                version, self.last_note().get("parts", [])
            )

    def _parts_with(self, version: Version, parts: list) -> list:
        """Return the table's manifest after adding ``version`` to the existing ``parts``."""
        raise NotImplementedError

    def _scan(self, *paths: str) -> DataFrame:
        schema = StructType.fromJson(self.folder.latest().note["schema"])
        return self.spark.read.schema(schema).parquet(*paths)


class AppendTable(BatchTable):
    """An append-only table containing the rows of all batches.

    Its parts are contiguous version ranges; gaps occur only after an interrupted write.
    """

    def append(self, rows: DataFrame, batch: BatchName, **metadata: Any) -> None:
        if not self.has(batch):
            self._write(rows, batch, **metadata)

    def read(self) -> DataFrame:
        versions = (
            n for bounds in self.folder.latest().note["parts"] for n in range(*bounds)
        )
        return self._scan(
            *(f"{self.folder.path_of(version)}/rows" for version in versions)
        )

    def _parts_with(self, version, parts):
        start = (
            parts.pop()[0]
            if parts and parts[-1][1] == version.number
            else version.number
        )
        return [*parts, [start, version.number + 1]]


class KeyedTable(BatchTable):
    """A merge-on-read table that returns the latest row for each key.

    Its parts are (directory, compaction level) pairs, newest first. Each batch writes only changed
    rows. Once ``compact_every`` parts share a level, they are compacted into one part at the next
    level, so the part count and write amplification grow logarithmically with the batch count.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        compact_every: int = 8,
    ):
        super().__init__(spark, root)
        self.keys = list(keys)
        self.compact_every = compact_every

    def upsert(self, updates_df: DataFrame, batch: BatchName) -> None:
        """Update existing keys and insert new ones. Keys must be unique in ``updates_df``."""
        if not self.has(batch):
            self._write(bucket_by_keys(updates_df, self.keys), batch)

    def last_written(self) -> DataFrame:
        """Return the rows upserted by the latest batch."""
        return self._scan(self.folder.latest() / "rows").drop(BUCKET_COLUMN)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtering to the keys in ``only`` before merging."""
        return self._merged(self.folder.latest().note["parts"], only)

    def _parts_with(self, version, parts):
        fan_in = self.compact_every
        while len(parts) >= fan_in and (level := parts[0][1]) == parts[fan_in - 1][1]:
            name = f"level_{level + 1}"
            bucket_by_keys(self._merged(parts[:fan_in]), self.keys).write.parquet(
                version / name
            )
            parts = [[f"{version.name}/{name}", level + 1], *parts[fan_in:]]
        return [[f"{version.name}/rows", 0], *parts]

    def _merged(self, parts: list, only: DataFrame | None = None) -> DataFrame:
        part_dfs = [self._scan(f"{self.folder.root}/{name}") for name, _ in parts]
        ranked_dfs = (
            part_df.withColumn("_age", F.lit(age))
            for age, part_df in enumerate(part_dfs)
        )
        df = reduce(DataFrame.unionByName, ranked_dfs)
        df = df if only is None else filter_by_keys(df, only, self.keys)
        value_cols = [
            c for c in part_dfs[0].columns if c not in (*self.keys, BUCKET_COLUMN)
        ]
        if len(parts) == 1:
            return df.select(*self.keys, *value_cols)
        return df.groupBy(*self.keys).agg(
            *(F.min_by(c, "_age").alias(c) for c in value_cols)
        )
