"""Combine boolean column expressions with AND or OR."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)
