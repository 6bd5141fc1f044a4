"""Add group features to every click, handling data skew.

Nearly all groups fall within one ip, and nearly all ips have few clicks. These clicks are shuffled
once, by ip, into partitions of bounded size, and every feature is a window over that partitioning.
Windows need a sort per grouping, so a large log with many groupings is instead sorted once, and
each task uses hash-based pandas grouping on a few ips at a time.

Groups that may be too large for a task (those of a hot ip and those spanning ips) are never
shuffled into one partition. Their aggregates are precomputed and joined back. For sequence features
they are split into slices, and each slice looks up the one value it needs from the others.

Folds that share clicks also share the shuffle: clicks are exploded into folds only afterwards.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegralType

from clickodds.functions.logic import all_not_null
from clickodds.operators.features import (
    Feature,
    FrameFeature,
    SequenceFeature,
    GroupAggregate,
)
from clickodds.operators.ordering import SLICE_COLUMN, TableOrder
from clickodds.operators.skew import Lookups, join_lookups, build_hot_key_condition
from clickodds.session import FRAME_ROWS, repartition_by_row_count, run_concurrently
from clickodds.sources.scratch import materialize

CHUNK, FOLD = "chunk", "fold"
# Up to this many groupings, the window sorts cost about as much as converting the rows to pandas.
GROUPING_COUNT_THRESHOLD = 4
BATCHES_PER_FRAME = 4
MAX_BATCH_ROWS = 10_000
NULLABLE_INTEGERS = dict.fromkeys(
    (pa.int8(), pa.int16(), pa.int32(), pa.int64()), pd.Int64Dtype()
)


def add_features(
    clicks: DataFrame,
    features: Sequence[Feature],
    order_by: Sequence[str],
    anchor: str = "ip",
    folds: int | None = None,
) -> DataFrame:
    """Add one column per feature, without dropping or duplicating rows.

    ``order_by`` uniquely identifies a click and defines the sort order. ``anchor`` is the
    high-cardinality partition key that most groupings include.

    With ``folds``, a click belongs to the fold given by its ``chunk``, or to all folds if that is
    ``folds + 1``. It then appears once per ``fold``, with features computed within that fold.
    """
    order_by = tuple(order_by)
    if folds:
        features = [
            replace(feature, keys=(*feature.keys, FOLD)) for feature in features
        ]
    anchored = [feature for feature in features if anchor in feature.keys]
    unanchored = [feature for feature in features if anchor not in feature.keys]
    base_df = _explode_folds(clicks, folds)
    df = (
        _add_by_anchor(clicks, anchored, order_by, anchor, folds)
        if anchored
        else base_df
    )
    df = _add_by_lookups(df, base_df, unanchored, order_by)
    return df.select(*base_df.columns, *(feature.name for feature in features))


def aggregate_groups(
    clicks: DataFrame, features: Sequence[GroupAggregate]
) -> DataFrame:
    """Aggregate to one row per group, excluding null keys. All features must have the same keys."""
    keys = features[0].keys
    aggregates = [feature.aggregate() for feature in features]
    return clicks.where(all_not_null(keys)).groupBy(*keys).agg(*aggregates)


def group_by_keys(features: Iterable[Feature]) -> dict[tuple[str, ...], list[Feature]]:
    """Group features by their grouping keys, ignoring key order."""
    groups = defaultdict(list)
    for feature in features:
        groups[tuple(sorted(feature.keys))].append(feature)
    return dict(groups)


def _explode_folds(clicks: DataFrame, folds: int | None) -> DataFrame:
    if not folds:
        return clicks
    ids = F.when(F.col(CHUNK) <= folds, F.array(CHUNK)).otherwise(
        F.lit(list(range(1, folds + 1)))
    )
    return clicks.withColumn(FOLD, F.explode(ids))


def _add_by_anchor(
    clicks: DataFrame,
    features: Sequence[Feature],
    order_by: tuple[str, ...],
    anchor: str,
    folds: int | None,
) -> DataFrame:
    row_count = clicks.count()
    is_hot = build_hot_key_condition(clicks, [anchor], row_count)
    regular_df = clicks if is_hot is None else clicks.where(~is_hot)
    regular_df = repartition_by_row_count(regular_df, row_count, anchor)
    exploded = _explode_folds(regular_df, folds)
    if row_count >= FRAME_ROWS.get(clicks.sparkSession) and _can_use_frames(
        exploded, features, folds
    ):
        regular_df = _add_by_frames(regular_df, features, order_by, anchor, folds)
    else:
        regular_df = _add_by_windows(exploded, features, order_by)
    if is_hot is None:
        return regular_df
    # Materialize the hot-key rows to avoid scanning the whole log for each grouping.
    hot_df = _explode_folds(materialize(clicks.where(is_hot)), folds)
    return regular_df.unionByName(_add_by_lookups(hot_df, hot_df, features, order_by))


def _add_by_windows(
    df: DataFrame, features: Sequence[Feature], order_by: tuple[str, ...]
) -> DataFrame:
    """Add features using window functions. Each group must lie within one partition.

    Features share a sort when one sort key is a prefix of the other.
    """
    sorts: dict[tuple[str, ...], list[Feature]] = {}
    for feature in sorted(
        features, key=lambda feature: -len(feature.sort_key(order_by))
    ):
        required_key = feature.sort_key(order_by)
        shared_key = next(
            (k for k in sorts if k[: len(required_key)] == required_key), required_key
        )
        sorts.setdefault(shared_key, []).append(feature)

    for sort_key, sort_features in sorts.items():
        df = df.sortWithinPartitions(*sort_key).withColumns(
            {
                f.name: _when_keys_not_null(f, f.over_group(order_by))
                for f in sort_features
            }
        )
    return df


def _can_use_frames(
    clicks: DataFrame, features: Sequence[Feature], folds: int | None
) -> bool:
    """Check whether computing the features in pandas is both worthwhile and supported.

    Features must share one sort order and have integer inputs, as pandas treats NaN as missing.
    """
    integer_cols = {
        col.name for col in clicks.schema if isinstance(col.dataType, IntegralType)
    }
    return (
        len(group_by_keys(features)) * (folds or 1) > GROUPING_COUNT_THRESHOLD
        and all(isinstance(f, FrameFeature) for f in features)
        and not any(isinstance(f, SequenceFeature) and f.first_by for f in features)
        and integer_cols.issuperset(_input_columns(features))
    )


def _input_columns(features: Sequence[Feature]) -> list[str]:
    names = {name for f in features for name in (*f.keys, getattr(f, "value", None))}
    return sorted(names - {None})


def _add_by_frames(
    df: DataFrame,
    features: Sequence[Feature],
    order_by: tuple[str, ...],
    anchor: str,
    folds: int | None,
) -> DataFrame:
    """Compute the ``_add_by_windows`` columns in pandas, for rows partitioned by ``anchor``."""
    window_exprs = {
        f.name: _when_keys_not_null(f, f.over_group(order_by)) for f in features
    }
    schema = _explode_folds(df, folds).withColumns(window_exprs).schema
    arrow_types = {name: to_arrow_type(schema[name].dataType) for name in window_exprs}
    input_cols = [name for name in _input_columns(features) if name in df.columns]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_key(batches, anchor, BATCHES_PER_FRAME + (folds or 0)):
            pdf = table.select(input_cols).to_pandas(types_mapper=NULLABLE_INTEGERS.get)
            group_ids = {
                keys: _group_ids(pdf, keys) for keys in group_by_keys(features)
            }
            for indices, columns in _iter_folds(table, folds):
                fold_pdf = pdf.iloc[indices]
                for keys, key_features in group_by_keys(features).items():
                    groups = fold_pdf.groupby(group_ids[keys][indices], sort=False)
                    for feature in key_features:
                        values = feature.over_frame(fold_pdf, groups)
                        columns[feature.name] = pa.array(
                            values, arrow_types[feature.name]
                        )
                yield from pa.table(columns).select(schema.names).to_batches(
                    MAX_BATCH_ROWS
                )

    result = df.sortWithinPartitions(anchor, *order_by).mapInArrow(
        process_partition, schema
    )
    return result.withColumns(
        {f.name: _when_keys_not_null(f, F.col(f.name)) for f in features}
    )


def _group_ids(pdf: pd.DataFrame, keys: Sequence[str]) -> np.ndarray:
    """Return each row's group ID over the keys present in ``pdf``, for reuse across folds."""
    groups = pdf.groupby([key for key in keys if key in pdf], sort=False, dropna=False)
    return groups.ngroup().to_numpy()


def _iter_folds(
    table: pa.Table, folds: int | None
) -> Iterator[tuple[np.ndarray | slice, dict]]:
    """Yield each fold's row indices and columns; the Arrow equivalent of ``_explode_folds``."""
    if not folds:
        yield slice(None), dict(zip(table.column_names, table.columns))
        return
    table, chunk_ids = table.combine_chunks(), table[CHUNK].to_numpy()
    for fold in range(1, folds + 1):
        if len(indices := np.flatnonzero((chunk_ids == fold) | (chunk_ids > folds))):
            columns = dict(zip(table.column_names, table.take(indices).columns))
            yield indices, columns | {FOLD: np.full(len(indices), fold, np.int32)}


def _rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_batches: int = BATCHES_PER_FRAME
) -> Iterator[pa.Table]:
    """Combine batches sorted by ``key`` into tables, splitting only at key boundaries."""
    pending = []
    for batch in batches:
        run_ends = pc.run_end_encode(batch[key]).run_ends
        if len(pending) >= min_batches and len(run_ends) > 1:
            split_index = run_ends[-2].as_py()
            yield pa.Table.from_batches([*pending, batch[:split_index]])
            pending, batch = [], batch[split_index:]
        pending.append(batch)
    if pending:
        yield pa.Table.from_batches(pending)


def _add_by_lookups(
    df: DataFrame,
    clicks: DataFrame,
    features: Sequence[Feature],
    order_by: tuple[str, ...],
) -> DataFrame:
    """Add features to ``df`` by joining lookup tables built from ``clicks``.

    ``clicks`` holds the same rows without feature columns, so it is cheap to scan.
    """
    aggregates = group_by_keys(f for f in features if isinstance(f, GroupAggregate))
    lookups = {
        keys: aggregate_groups(clicks, group) for keys, group in aggregates.items()
    }
    df = _join_lookups(df, clicks, lookups)

    features_by_order = defaultdict(list)
    for feature in features:
        if isinstance(feature, SequenceFeature):
            features_by_order[feature.order(order_by)].append(feature)
    for order, group in features_by_order.items():
        # A group has one summary row per slice it spans, so use as few slices as possible.
        df = _add_by_slices(df, TableOrder(clicks, order, min_tasks=1), group)
    return df


def _add_by_slices(
    df: DataFrame, order: TableOrder, features: Sequence[SequenceFeature]
) -> DataFrame:
    """Add sequence features slice by slice.

    For any group, a task holds at most one slice of rows or one summary per slice.
    """
    clicks = order.sliced(order.table)
    carry_lookups = {}
    for keys, group in group_by_keys(features).items():
        summary_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
        carry_lookups[(*keys, SLICE_COLUMN)] = (
            clicks.groupBy(*keys, SLICE_COLUMN)
            .agg(*(feature.summary(order.key).alias(feature.name) for feature in group))
            .withColumns(
                {f.name: f.carry(F.col(f.name), summary_window) for f in group}
            )
        )

    exprs = {}
    for feature in features:
        window = Window.partitionBy(SLICE_COLUMN, *feature.keys).orderBy(*order.columns)
        exprs[feature.name] = _when_keys_not_null(
            feature, feature.resolve(window, F.col(feature.name))
        )
    df = _join_lookups(order.sliced(df), clicks, carry_lookups)
    return (
        repartition_by_row_count(df, order.row_count, SLICE_COLUMN)
        .withColumns(exprs)
        .drop(SLICE_COLUMN)
    )


def _join_lookups(df: DataFrame, clicks: DataFrame, lookups: Lookups) -> DataFrame:
    tables = run_concurrently(
        df.sparkSession, *(partial(materialize, t) for t in lookups.values())
    )
    return join_lookups(df, dict(zip(lookups, tables)), skewed_like=clicks)


def _when_keys_not_null(feature: Feature, value: Column) -> Column:
    return F.when(all_not_null(feature.keys), value)
