"""Base classes for learners and models: class-weighted fitting, scoring, saving and loading."""

from abc import ABC, abstractmethod
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass, replace
from typing import Any, ClassVar

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickodds.functions.probability import class_weight
from clickodds.operators.matrices import MAX_ROWS_PER_TASK, repartition_by_id
from clickodds.operators.preparation import Predictors, sql_double
from clickodds.operators.profiling import ClassCounts
from clickodds.session import DEFAULT_SEED, cached
from clickodds.sources.paths import SharedPath

MIN_ROWS_PER_FIT_TASK = 15_000
MAX_ROWS_PER_TREE_TASK = 2_500_000
TASK_ROWS_PER_NODE = 2500

Report = dict[str, Any]


@dataclass(frozen=True)
class Model:
    """A fitted MLlib pipeline mapping raw predictors to a probability, with its training report."""

    pipeline: PipelineModel
    predictors: Predictors
    report: Report

    def score(self, df: DataFrame, output_col: str = "pred") -> DataFrame:
        """Append the predicted install probability as ``output_col``."""
        input_df = df.select(F.struct("*").alias("_input"), *self.predictors.names)
        return self.pipeline.transform(input_df).select(
            "_input.*", F.col("pred").alias(output_col)
        )

    def after(self, stage: Transformer) -> "Model":
        """Return a copy of the model with ``stage`` prepended to its pipeline."""
        return replace(self, pipeline=PipelineModel([stage, *self.pipeline.stages]))

    def save(self, spark: SparkSession, path: str) -> None:
        self.pipeline.save(f"{path}/pipeline")
        metadata = {"predictors": asdict(self.predictors), "report": self.report}
        SharedPath(spark, f"{path}/model.json").write_json(metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Model":
        metadata = SharedPath(spark, f"{path}/model.json").read_json()
        predictors = Predictors(
            **{k: tuple(v) for k, v in metadata["predictors"].items()}
        )
        return cls(
            PipelineModel.load(f"{path}/pipeline"), predictors, metadata["report"]
        )


@dataclass(frozen=True, kw_only=True)
class Learner(ABC):
    """Base classifier that weights installs by ``positive_weight`` to offset class imbalance."""

    positive_weight: float = 1.0
    seed: int = DEFAULT_SEED

    # Minimum number of distinct classes the algorithm requires in the training data.
    classes_needed: ClassVar[int] = 2

    def fit(self, train_df: DataFrame, predictors: Predictors) -> Model:
        """Fit a model on rows with a unique ``id``, a ``label`` and the predictor columns.

        Single-class training data produces a constant model that predicts that class.
        """
        counts = ClassCounts.of(train_df)
        if not counts.has_both:
            stages = [prediction_stage(sql_double(counts.positives > 0))]
            report = {}
        else:
            weight = class_weight(F.col("label"), self.positive_weight).alias("weight")
            weighted_df = train_df.select("id", "label", weight, *predictors.names)
            with self._held(weighted_df, counts.rows) as weighted_df:
                stages, report = self._fit(weighted_df, predictors, counts)
        return Model(PipelineModel(stages), predictors, {**counts._asdict(), **report})

    def _held(self, df: DataFrame, row_count: int) -> AbstractContextManager[DataFrame]:
        """Cache the data during the fit. Learners with their own storage format override this."""
        return cached(self._in_tasks(df, row_count))

    def _in_tasks(self, df: DataFrame, row_count: int) -> DataFrame:
        """Repartition the data for the training tasks."""
        return repartition_by_id(df, row_count, MIN_ROWS_PER_FIT_TASK)

    @abstractmethod
    def _fit(
        self, df: DataFrame, predictors: Predictors, counts: ClassCounts
    ) -> tuple[list[Transformer], Report]:
        """Fit on the weighted rows and return the stages that compute ``pred``, plus a report."""

    def _penalty(self, counts: ClassCounts, c: float) -> float:
        """Convert the inverse regularization strength ``c`` to MLlib's ``regParam``.

        The equivalent objective is ``c`` times the summed loss plus half the squared L2 norm.
        """
        return 1 / (c * (counts.positives * self.positive_weight + counts.negatives))


def repartition_for_trees(df: DataFrame, row_count: int, num_nodes: int) -> DataFrame:
    """Repartition for tree training, scaling the partition size with the number of tree nodes.

    Each task sends one histogram per node regardless of its row count.
    """
    max_rows = min(
        max(TASK_ROWS_PER_NODE * num_nodes, MAX_ROWS_PER_TASK), MAX_ROWS_PER_TREE_TASK
    )
    return repartition_by_id(df, row_count, MIN_ROWS_PER_FIT_TASK, max_rows)


def prediction_stage(sql_expr: str) -> SQLTransformer:
    """Build a final pipeline stage that computes ``pred`` from a SQL expression."""
    return SQLTransformer(statement=f"SELECT *, {sql_expr} AS pred FROM __THIS__")
