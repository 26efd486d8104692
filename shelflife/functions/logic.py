"""Boolean, lookup and status label expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, create_map, lit, when


def holds(condition: Column) -> Column:
    """Coalesce a null condition to false, so that it can be negated without dropping rows."""
    return coalesce(condition, lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def translate(column: str, mapping: Mapping) -> Column:
    """Look up a column's values in a static mapping, returning null for missing keys."""
    entries = [lit(item) for entry in mapping.items() for item in entry]
    return create_map(*entries)[col(column)]


def safety_status(at_risk_count: Column) -> Column:
    """Return ``SAFE`` if a cutoff puts no rows at risk, otherwise ``DANGER``."""
    return when(at_risk_count == 0, "SAFE").otherwise("DANGER")
