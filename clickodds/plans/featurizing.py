"""Build and publish feature tables and model matrices from click logs."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame

from clickodds.operators.feature_sets import FeatureSet
from clickodds.operators.feature_specs import FeatureSpecs
from clickodds.operators.preparation import weighted_matrix
from clickodds.operators.roles import (
    ClickLogs,
    filter_valid_clicks,
    filter_invalid_clicks,
)
from clickodds.plans.recipes import Recipe
from clickodds.sources.folders import OutputFolder
from clickodds.sources.parquet import write_table

logger = logging.getLogger(__name__)


def quarantine_invalid_clicks(
    clicks: DataFrame, output_path: str, signature: str | None = None
) -> DataFrame:
    """Return the valid clicks and publish the invalid ones to ``output_path/quarantine``.

    If ``signature`` matches a previous run, that run's quarantine output is reused.
    """
    OutputFolder(clicks.sparkSession, f"{output_path}/quarantine").resume(
        signature,
        lambda version: write_table(filter_invalid_clicks(clicks), version / "clicks"),
    )
    return filter_valid_clicks(clicks)


def featurize(logs: ClickLogs, feature_set: FeatureSet, output_path: str) -> DataFrame:
    """Return each valid click's role, id, label and predictors, aggregating over all three logs."""
    features_df = feature_set.add_to(
        quarantine_invalid_clicks(logs.pooled(), output_path)
    )
    return features_df.select("role", "id", "label", *feature_set.predictors)


def export_features(
    logs: ClickLogs, feature_set: FeatureSet, output_path: str
) -> DataFrame:
    """Featurize the logs and publish the result to ``output_path/features``, partitioned by role."""
    features_df = featurize(logs, feature_set, output_path)
    with OutputFolder(logs.spark, f"{output_path}/features").publish(
        set=feature_set.name
    ) as version:
        return write_table(features_df, version / "rows", ("role",))


def featurize_by_specs(
    log: DataFrame, specs_df: DataFrame, output_path: str
) -> DataFrame:
    """Compute the specified features in long format; report skipped specs in ``output_path/specs``."""
    specs = FeatureSpecs.read(specs_df)
    folder = OutputFolder(log.sparkSession, f"{output_path}/specs")
    with folder.publish(used=list(specs.features), skipped=specs.skipped):
        for name, reason in specs.skipped.items():
            logger.warning("skipping the feature spec %s: %s", name, reason)
    return specs.compute(log)


def export_matrix(logs: ClickLogs, recipe: Recipe, output_path: str) -> DataFrame:
    """Publish a recipe's feature matrix for an external learner.

    The matrix is partitioned by role and published with metadata describing its predictors.
    """
    features_df = recipe.features.add_to(
        quarantine_invalid_clicks(logs.pooled(), output_path)
    )
    matrix_df = weighted_matrix(
        features_df, recipe.predictors, recipe.learner.positive_weight
    )
    folder = OutputFolder(logs.spark, f"{output_path}/matrix")
    with folder.publish(predictors=asdict(recipe.predictors)) as version:
        return write_table(matrix_df, version / "rows", ("role",))
