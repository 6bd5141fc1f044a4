"""A versioned store for all models' predictions, partitioned by model, fold and role."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickodds.operators.metrics import roc_auc
from clickodds.operators.predictions import FILE_KEY
from clickodds.operators.roles import select_role
from clickodds.schema import HOLDOUT, PREDICTION_SCHEMA, conform_to_schema, to_ddl
from clickodds.sources.folders import OutputFolder, Version
from clickodds.sources.parquet import read_stored, write_table

STORED_PREDICTION_SCHEMA = {**PREDICTION_SCHEMA, "run_no": "int"}


class PredictionFile(NamedTuple):
    """The partition key for the predictions of one model, fold and role."""

    model: str
    fold: int
    role: str


@dataclass(frozen=True)
class StoredFile:
    version: Version
    run_no: int | None


class PredictionStore:
    """Writes whole partitions as new versions. A partition's latest committed version is active.

    Replacing a fold is therefore atomic and rewrites no other fold. A version marked ``staged`` in
    its metadata stays inactive until ``adopt`` activates it along with the model's other folds.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = OutputFolder(spark, root)

    @contextmanager
    def writing(self, predictions: DataFrame, **metadata: Any) -> Iterator[Version]:
        """Write whole partitions and their holdout AUCs, then yield the uncommitted version."""
        if "run_no" not in predictions.columns:
            predictions = predictions.withColumn("run_no", F.lit(None))
        with self.folder.publish(**metadata) as version:
            typed_df = conform_to_schema(
                predictions, STORED_PREDICTION_SCHEMA, "the predictions"
            )
            stored_df = write_table(typed_df, version / "scores", FILE_KEY)
            # Safe to collect: one row per model, fold and role, regardless of the number of clicks.
            partitions = (
                stored_df.groupBy(*FILE_KEY)
                .agg(F.max("run_no").alias("run_no"))
                .collect()
            )
            version.note["files"] = [partition.asDict() for partition in partitions]
            if any(partition.role == HOLDOUT for partition in partitions):
                holdout_df = select_role(stored_df, HOLDOUT).filter(
                    F.col("pred").isNotNull()
                )
                write_table(roc_auc(holdout_df, ["model", "fold"]), version / "metrics")
            yield version

    def write(self, predictions: DataFrame, **metadata: Any) -> Version:
        with self.writing(predictions, **metadata) as version:
            return version

    def find(self, signature: str) -> Version | None:
        """Return the latest version with the given signature, whether or not it is active."""
        versions = self.folder.newest_first()
        return next((v for v in versions if v.note.get("signature") == signature), None)

    def adopt(self, model: str, versions: Sequence[Version]) -> None:
        """Atomically replace a model's active versions with the given ones."""
        version_names = sorted(version.name for version in versions)
        active = [
            stored
            for partition, stored in self.contents().items()
            if partition.model == model
        ]
        if {stored.version.name for stored in active} != set(version_names):
            with self.folder.publish(files=[], adopted={model: version_names}):
                pass

    def contents(self) -> dict[PredictionFile, StoredFile]:
        """Return the active partitions, reading only version metadata."""
        partitions, pinned_by_model = {}, {}
        for version in self.folder.newest_first():
            pinned_by_model = version.note.get("adopted", {}) | pinned_by_model
            for entry in version.note["files"]:
                partition = PredictionFile(entry["model"], entry["fold"], entry["role"])
                pinned = pinned_by_model.get(partition.model)
                if (
                    not version.note.get("staged")
                    if pinned is None
                    else version.name in pinned
                ):
                    partitions.setdefault(
                        partition, StoredFile(version, entry["run_no"])
                    )
        return partitions

    def read(self) -> DataFrame:
        """Read all active predictions. Filters on model, fold or role use partition pruning."""
        partitions_by_path = defaultdict(list)
        for partition, stored in self.contents().items():
            partitions_by_path[stored.version / "scores"].append(partition)
        dfs = [
            read_stored(
                self.spark, path, to_ddl(STORED_PREDICTION_SCHEMA), FILE_KEY
            ).filter(is_in_combinations(FILE_KEY, partitions))
            for path, partitions in partitions_by_path.items()
        ]
        return reduce(
            DataFrame.unionByName,
            dfs or [self.spark.createDataFrame([], to_ddl(STORED_PREDICTION_SCHEMA))],
        )


def is_in_combinations(columns: tuple[str, ...], combinations: list[tuple]) -> Column:
    """Build a multi-column IN predicate. Only the first column may contain arbitrary text."""
    return F.concat_ws("/", *columns).isin(
        ["/".join(map(str, values)) for values in combinations]
    )
