"""Deterministic, exact-size splits that depend only on the seed and row ids, not on file layout."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickodds.operators.ordering import TableOrder
from clickodds.schema import HOLDOUT
from clickodds.session import DEFAULT_SEED

FIT, VALIDATION = "fit", "validation"
CHUNK_PREFIX = "chunk_"
FIRST_CHUNK = f"{CHUNK_PREFIX}1"
MAX_HOLDOUT_ROWS = 25_000_000


def split_sizes(
    row_count: int, chunks: int, holdout_rows: int | None = None
) -> dict[str, int]:
    """Return row counts for the equal-sized chunks and the holdout, which includes the remainder.

    The holdout defaults to one eighth of the rows, capped at ``MAX_HOLDOUT_ROWS``, which is enough
    to evaluate a model.
    """
    if holdout_rows is None:
        holdout_rows = min(MAX_HOLDOUT_ROWS, row_count // 8)
    if chunks < 1 or holdout_rows < 0:
        raise ValueError(
            "a split needs at least one chunk and a holdout of zero rows or more"
        )
    chunk_rows = max(row_count - holdout_rows, 0) // chunks
    sizes = {f"{CHUNK_PREFIX}{number}": chunk_rows for number in range(1, chunks + 1)}
    return {**sizes, HOLDOUT: row_count - chunks * chunk_rows}


def shuffle_rows(
    df: DataFrame, id_col: str = "row_id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``shuffled_position``, a seeded permutation of 0 to n - 1."""
    return _random_order(df, id_col, seed).numbered("shuffled_position").drop("_draw")


def split_chunks(
    df: DataFrame,
    chunks: int = 1,
    holdout_rows: int | None = None,
    id_col: str = "row_id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly assign rows to training chunks and a holdout, sized by ``split_sizes``.

    Adds ``split`` (``chunk_1``, ``chunk_2``, ... or ``holdout``) and ``split_position``.
    """
    order = _random_order(df, id_col, seed)
    chunk_rows = split_sizes(order.row_count, chunks, holdout_rows)[FIRST_CHUNK]
    chunk_index = F.lit(chunks)
    if chunk_rows:
        chunk_index = F.least(chunk_index, F.expr(f"_position div {chunk_rows}"))
    chunk_name = F.concat(F.lit(CHUNK_PREFIX), (chunk_index + 1).cast("string"))
    return order.numbered("_position").select(
        *df.columns,
        F.when(chunk_index < chunks, chunk_name).otherwise(HOLDOUT).alias("split"),
        (F.col("_position") - chunk_index * chunk_rows).alias("split_position"),
    )


def split_folds(
    df: DataFrame, num_folds: int, id_col: str = "row_id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign every row a random 1-based ``fold``. Fold sizes differ by at most one row."""
    if num_folds < 1:
        raise ValueError("a split needs at least one fold")
    fold = (F.col("shuffled_position") % num_folds + 1).cast("int")
    return shuffle_rows(df, id_col, seed).select(*df.columns, fold.alias("fold"))


def split_at_random(
    df: DataFrame,
    fraction: Fraction = Fraction(1, 10),
    id_col: str = "row_id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Mark exactly ``ceil(fraction * n)`` random rows as ``validation``, without repartitioning."""
    order = _random_order(df, id_col, seed)
    is_validation = order.among_first(math.ceil(fraction * order.row_count))
    return order.table.withColumn(
        "split", F.when(is_validation, VALIDATION).otherwise(FIT)
    ).drop("_draw")


def split_tail(
    df: DataFrame,
    fraction: Fraction = Fraction(1, 20),
    id_col: str = "row_id",
    position: str | None = None,
) -> DataFrame:
    """Mark the last ``fraction`` of the rows, ordered by ``id_col``, as ``validation``.

    If ``position`` is given, also add a row index column with that name.
    """
    order = TableOrder(df, [id_col])
    fit_rows = math.floor((1 - fraction) * order.row_count)
    if position is None:
        is_fit = order.among_first(fit_rows)
    else:
        df = order.numbered(position)
        is_fit = F.col(position) < fit_rows
    return df.withColumn("split", F.when(is_fit, FIT).otherwise(VALIDATION))


def _random_order(df: DataFrame, id_col: str, seed: int) -> TableOrder:
    seeded_hash = F.xxhash64(F.lit(seed).cast("bigint"), F.col(id_col))
    return TableOrder(df.withColumn("_draw", seeded_hash), ["_draw", id_col])
