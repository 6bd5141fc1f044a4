"""Feature preprocessing: imputation, scaling, encoding and class weighting."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickodds.functions.numbers import wrap_unsigned
from clickodds.functions.probability import class_weight
from clickodds.operators.skew import join_lookups
from clickodds.sources.scratch import materialize

# A column's mean and stddev use five buffer fields, and Spark's codegen supports up to 100.
COLUMNS_PER_SCAN = 14


@dataclass(frozen=True)
class Predictors:
    """A model's ordered input columns and the subset that is categorical."""

    names: tuple[str, ...]
    categorical: tuple[str, ...] = ()

    @property
    def numeric(self) -> tuple[str, ...]:
        return tuple(name for name in self.names if name not in self.categorical)


def sql_double(value: float) -> str:
    """Format a value as a SQL double literal without losing precision."""
    return f"({float(value)!r}D)"


def fill_missing_sql(name: str, fill_value: float = 0.0) -> str:
    """Return SQL that casts a column to double and replaces null and NaN with ``fill_value``."""
    return f"coalesce(nanvl(CAST(`{name}` AS DOUBLE), NULL), {sql_double(fill_value)})"


def build_replace_stage(expressions: Mapping[str, str]) -> SQLTransformer:
    """Build a pipeline stage, saved with its model, that replaces columns with SQL expressions."""
    if not expressions:
        return SQLTransformer(statement="SELECT * FROM __THIS__")
    names = ", ".join(f"`{name}`" for name in expressions)
    projections = ", ".join(f"{sql} AS `{name}`" for name, sql in expressions.items())
    return SQLTransformer(
        statement=f"SELECT * EXCEPT ({names}), {projections} FROM __THIS__"
    )


def build_imputer(columns: Sequence[str], fill_value: float = 0.0) -> SQLTransformer:
    """Build a stage that casts columns to double and imputes missing values with ``fill_value``."""
    return build_replace_stage(
        {name: fill_missing_sql(name, fill_value) for name in columns}
    )


def fit_scaler(
    df: DataFrame, columns: Sequence[str], min_stddev: float = 1.0
) -> SQLTransformer:
    """Fit a stage that fills nulls with 0 and computes ``(x - mean) / max(sample std, min_stddev)``.

    The lower bound avoids amplifying noise in near-constant columns.
    """
    moments = []
    for start in range(0, len(columns), COLUMNS_PER_SCAN):
        imputed = [
            F.expr(fill_missing_sql(name))
            for name in columns[start : start + COLUMNS_PER_SCAN]
        ]
        stats_df = df.agg(
            F.array(*map(F.avg, imputed)), F.array(*map(F.stddev_samp, imputed))
        )
        moments += zip(*stats_df.first())
    expressions = {}
    for name, (mean, stddev) in zip(columns, moments):
        divisor = max(stddev or 0.0, min_stddev)
        expressions[name] = (
            f"({fill_missing_sql(name)} - {sql_double(mean or 0)}) / {sql_double(divisor)}"
        )
    return build_replace_stage(expressions)


def label_encode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_code``, each value's zero-based rank among the distinct non-null values.

    A column's distinct values are ranked in a single window partition, so use this for categorical
    columns, not high-cardinality ids.
    """
    rank = F.row_number().over(Window.partitionBy("input").orderBy("value")) - 1
    categories_df = df.unpivot([], list(columns), "input", "value").dropna().distinct()
    codes_df = materialize(categories_df.withColumn("code", rank))
    lookups = {
        (name,): codes_df.filter(F.col("input") == name).select(
            F.col("value").alias(name), F.col("code").alias(f"{name}_code")
        )
        for name in columns
    }
    return join_lookups(df, lookups)


def downcast_unsigned(df: DataFrame, bit_widths: Mapping[str, int]) -> DataFrame:
    """Add ``<column>_u<width>``, wrapping values into the unsigned range instead of failing."""
    return df.withColumns(
        {
            f"{name}_u{width}": wrap_unsigned(F.col(name), width)
            for name, width in bit_widths.items()
        }
    )


def weighted_matrix(
    df: DataFrame, predictors: Predictors, positive_weight: float
) -> DataFrame:
    """Return each click's predictors as an array of doubles, with its label and class weight."""
    return df.select(
        "role",
        "id",
        F.array(*(F.col(name).cast("double") for name in predictors.names)).alias(
            "features"
        ),
        "label",
        class_weight(F.col("label"), positive_weight).alias("weight"),
    )
