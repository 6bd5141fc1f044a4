"""Group features declared in a spec table, so that adding a feature needs no code change."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from clickodds.functions.times import time_parts
from clickodds.operators.features import (
    Count,
    DistinctCount,
    Feature,
    Mean,
    RunningCount,
    Skewness,
    Variance,
)
from clickodds.operators.group_features import add_features
from clickodds.schema import CODE_COLUMNS, conform_to_schema

SPEC_SCHEMA = {
    "feature_name": "string",
    "group_cols": "array<string>",
    "value_col": "string",
    "agg_code": "int",
}
KNOWN_COLUMNS = ("ip", *CODE_COLUMNS, "day", "hour")
# Maps each agg_code to its feature class.
AGGREGATES = {
    0: Count,
    1: Mean,
    2: Variance,
    3: Skewness,
    4: DistinctCount,
    5: RunningCount,
}
# Each spec adds a column to a single query plan, so a larger table is rejected as a mistake.
MAX_SPECS = 10_000


@dataclass(frozen=True)
class FeatureSpecs:
    """Features parsed from a spec table and skip reasons for invalid specs, keyed by name."""

    features: dict[str, Feature]
    skipped: dict[str, str]

    @classmethod
    def read(cls, spec_df: DataFrame) -> "FeatureSpecs":
        specs = conform_to_schema(spec_df, SPEC_SCHEMA, "the spec table").take(
            MAX_SPECS + 1
        )
        if len(specs) > MAX_SPECS:
            raise ValueError(f"a spec table may hold {MAX_SPECS} specs at most")
        features, skipped = {}, {}
        for index, spec in enumerate(specs):
            if reason := _find_spec_error(spec):
                skipped[spec.feature_name] = reason
            else:
                features[spec.feature_name] = _build_feature(f"_feature_{index}", spec)
        return cls(features, skipped)

    def compute(self, clicks: DataFrame, key: str = "row_id") -> DataFrame:
        """Return one row per click and feature: ``key``, ``feature_name`` and ``feature_value``."""
        wide = add_features(
            clicks.withColumns(time_parts()), list(self.features.values()), [key]
        )
        pairs = [
            F.struct(F.lit(name), F.col(feature.name).cast("double"))
            for name, feature in self.features.items()
        ]
        pairs_type = "array<struct<feature_name: string, feature_value: double>>"
        return wide.select(key, F.inline(F.array(*pairs).cast(pairs_type)))


def _find_spec_error(spec: Row) -> str | None:
    if not spec.group_cols:
        return "no group columns"
    if unknown := [name for name in spec.group_cols if name not in KNOWN_COLUMNS]:
        return f"unknown group column {unknown[0]!r}"
    if spec.value_col not in KNOWN_COLUMNS:
        return f"unknown value column {spec.value_col!r}"
    if spec.agg_code not in AGGREGATES:
        return f"unknown aggregate code {spec.agg_code!r}"
    return None


def _build_feature(name: str, spec: Row) -> Feature:
    keys = tuple(column for column in KNOWN_COLUMNS if column in spec.group_cols)
    cls = AGGREGATES[spec.agg_code]
    return cls(name, keys) if cls is RunningCount else cls(name, keys, spec.value_col)
