"""Unpacking parallel per-position lists into one row per position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfare.functions.packed import element, split_packed


def unnest_parallel(
    df: DataFrame,
    keep: list[Column | str],
    driver: str,
    lists: dict[str, str],
    lenient: set[str] | frozenset[str] = frozenset(),
    strict: bool = True,
    index: str = "segment_index",
) -> DataFrame:
    """One row per token of the ``driver`` list, with token ``index`` of every list.

    ``lists`` maps output column to packed input column. A NULL driving list
    gives no rows; surplus tokens elsewhere are ignored. A list too short for
    a position fails the job when ``strict`` is true, unless its output column
    is in ``lenient``, in which case it gives NULL. This is a generator within
    the scan's stage: no shuffle.
    """
    arrays = {out: split_packed(src).alias(f"__arr_{out}") for out, src in lists.items()}
    staged = df.select(*keep, *arrays.values(), F.posexplode(split_packed(driver)).alias("__pos", "__tok"))
    keep_names = staged.columns[: len(keep)]
    out_cols = [F.col(k) for k in keep_names] + [F.col("__pos").cast("long").alias(index)]
    for out, _src in lists.items():
        arr = F.col(f"__arr_{out}")
        out_cols.append(
            element(arr, F.col("__pos"), strict=strict and out not in lenient, label=out).alias(out)
        )
    return staged.select(*out_cols)
