"""A lightweight persisted model that scores new clicks without access to the training data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clickodds.learners.base import Learner, Model
from clickodds.operators.feature_sets import IP_APP_COUNT, IP_APP_OS_COUNT
from clickodds.operators.features import Count
from clickodds.operators.preparation import Predictors
from clickodds.operators.roles import filter_valid_clicks, with_role
from clickodds.plans.group_statistics import StoredGroupStats
from clickodds.plans.recipes import CATEGORIES
from clickodds.schema import CLICK_SCHEMA, TRAIN, require_columns
from clickodds.sources.folders import OutputFolder

STANDARD_COUNTS = (IP_APP_COUNT, IP_APP_OS_COUNT)


@dataclass(frozen=True)
class Scorer:
    """A model based on categorical features and group counts precomputed from the training data.

    Each click is scored independently, so batch size does not affect the scores.
    """

    model: Model
    counts: StoredGroupStats

    @classmethod
    def train(
        cls,
        click_log: DataFrame,
        learner: Learner,
        output: str,
        counts: Sequence[Count] = (),
    ) -> "Scorer":
        """Fit on a labelled click log, and publish the model and group counts as one version."""
        spark = click_log.sparkSession
        clicks = filter_valid_clicks(with_role(click_log, TRAIN))
        predictors = Predictors(
            (*CATEGORIES, *(count.name for count in counts)), CATEGORIES
        )
        with OutputFolder(spark, output).publish() as version:
            group_stats = StoredGroupStats.save(clicks, counts, version / "counts")
            model = learner.fit(
                group_stats.attach_to(clicks, every_group=True), predictors
            )
            model.save(spark, version / "model")
        return cls(model, group_stats)

    @classmethod
    def load(cls, spark: SparkSession, output: str) -> "Scorer":
        version = OutputFolder(spark, output).latest()
        counts = StoredGroupStats.load(spark, version / "counts")
        return cls(Model.load(spark, version / "model"), counts)

    def score(self, clicks: DataFrame, output_col: str = "pred") -> DataFrame:
        """Return the clicks with a known device and OS, adding their install probability."""
        require_columns(clicks.columns, CLICK_SCHEMA, "the log to score")
        features_df = self.counts.attach_to(filter_valid_clicks(clicks))
        features_df = features_df.fillna(0, list(self.model.predictors.numeric))
        return self.model.score(features_df, output_col).select(
            *clicks.columns, output_col
        )
