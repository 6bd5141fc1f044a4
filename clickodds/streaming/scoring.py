"""Score clicks as they arrive."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from clickodds.plans.scoring import Scorer
from clickodds.schema import UNLABELLED_LOG_SCHEMA
from clickodds.streaming.base import AppendJob


class ClickScores(AppendJob):
    """Appends each valid click with its ``pred`` from the scorer saved at ``scorer_path``."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        scorer_path: str,
        input_types: Mapping[str, str] = UNLABELLED_LOG_SCHEMA,
    ):
        super().__init__(spark, output)
        self.scorer = Scorer.load(spark, scorer_path)
        self.input_types = input_types

    def _derive(self, rows, batch):
        return self.scorer.score(rows)
