"""Packed per-segment lists: text holding one token per flight segment, joined by '||'."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

PACKED_DELIMITER = "||"


def split_packed(c: Column | str, delimiter: str = PACKED_DELIMITER) -> Column:
    """Split on the literal delimiter, keeping empty tokens.

    'a||' gives ['a', ''], '' gives [''], NULL gives NULL. The delimiter is
    escaped because Spark's split takes a regular expression.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.split(col, re.escape(delimiter), -1)


def token_count(c: Column | str, delimiter: str = PACKED_DELIMITER) -> Column:
    """Number of tokens of a packed list; '' has one token, NULL gives NULL."""
    return F.array_size(split_packed(c, delimiter)).cast("long")


def element(arr: Column, index: Column, strict: bool = True, label: str = "list") -> Column:
    """0-based element of an array.

    Out of range gives NULL when ``strict`` is false and fails the job when it
    is true, whatever the ANSI setting. A NULL array gives NULL either way.
    """
    value = F.get(arr, index)
    if not strict:
        return value
    message = F.concat(
        F.lit(f"packed list {label} has no token at position "),
        index.cast("string"),
    )
    return F.when(index >= F.array_size(arr), F.raise_error(message).cast("string")).otherwise(value)
