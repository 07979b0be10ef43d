"""Multi-column predicates for validating rows and building reject reasons."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, isnull, when


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(operator.or_, conditions)


def any_null(columns: Iterable[str]) -> Column:
    """Return true if any of the columns is null."""
    return any_of(isnull(column) for column in columns)


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true if none of the columns is null."""
    return ~any_null(columns)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in input order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
