"""Pipeline stages shared by several learners. All of them are saved with their model."""

import io
from collections.abc import Sequence

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickodds.operators.preparation import build_imputer
from clickodds.sources.paths import SharedPath


def apply_stages(stages: Sequence[Transformer], df: DataFrame) -> DataFrame:
    return PipelineModel(list(stages)).transform(df)


def numeric_vector_stages(columns: Sequence[str]) -> list[Transformer]:
    """Build stages that fill nulls with 0 and assemble the columns into the ``features`` vector."""
    return [
        build_imputer(columns),
        VectorAssembler(inputCols=list(columns), outputCol="features"),
    ]


def fit_category_indexer(
    df: DataFrame, columns: Sequence[str], min_count: int
) -> StringIndexerModel:
    """Fit an indexer that encodes each categorical column as ``<column>_level``.

    Every value that occurs at least ``min_count`` times gets its own index, with no cardinality
    limit. Rarer values share the last index with unseen values to avoid overfitting.
    """
    frequent_values_df = (
        df.select(*(F.col(name).cast("string") for name in columns))
        .unpivot([], list(columns), "input", "value")
        .groupBy("input", "value")
        .count()
        .filter(F.col("value").isNotNull() & (F.col("count") >= min_count))
        .select(
            *(
                F.when(F.col("input") == name, F.col("value")).alias(name)
                for name in columns
            )
        )
    )
    return StringIndexer(
        inputCols=list(columns),
        outputCols=[f"{name}_level" for name in columns],
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    ).fit(frequent_values_df)


class PositiveProbability(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Extracts the positive-class probability from an MLlib classifier's output as ``pred``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("pred", vector_to_array("probability")[1])


class ArrayStage(Transformer, MLReadable, MLWritable):
    """A pipeline stage that stores its fitted state as named NumPy arrays."""

    def __init__(self, **arrays: np.ndarray):
        super().__init__()
        self.arrays = arrays

    def write(self) -> "_ArrayWriter":
        return _ArrayWriter(self)

    @classmethod
    def read(cls) -> "_ArrayReader":
        return _ArrayReader(cls)


class _ArrayWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        buffer = io.BytesIO()
        np.savez(buffer, **self.instance.arrays)
        SharedPath(self.sparkSession, f"{path}/arrays.npz").write_bytes(
            buffer.getvalue()
        )


class _ArrayReader(MLReader):
    def __init__(self, stage_class: type[ArrayStage]):
        super().__init__()
        self.stage_class = stage_class

    def load(self, path: str) -> ArrayStage:
        content = SharedPath(self.sparkSession, f"{path}/arrays.npz").read_bytes()
        return self.stage_class(**np.load(io.BytesIO(content)))
