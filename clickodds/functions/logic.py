"""Boolean expressions over a variable number of columns."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true where none of the columns is null."""
    return all_of(F.col(name).isNotNull() for name in columns)


def first_matching_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )


def all_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of all true conditions as an array."""
    names = (F.when(condition, name) for name, condition in conditions.items())
    return F.array_compact(F.array(*names))
