"""Embed learned model parameters as literals in a query plan."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_array_literal(values: Iterable[float]) -> Column:
    """Build an ``array<double>`` literal from a single string, avoiding ``lit``'s JVM call per element."""
    return F.split(F.lit(",".join(repr(float(value)) for value in values)), ",").cast(
        "array<double>"
    )
