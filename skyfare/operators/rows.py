"""Row conditions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(cols: list[str]) -> Column:
    """True when every named column is non-NULL."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
