"""Mix sources to target weights by Poisson replication.

Every document is repeated a number of times drawn from a Poisson
distribution whose mean is its source's repetition rate. The draw inverts
the distribution at a point hashed from the document, so a rerun, or a task
repeated after a lost executor, gives the same mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfare.workspace import stored


def repetition_rates(docs: DataFrame, source_column: str = "source", text_column: str = "text", exponent: float = 0.7) -> DataFrame:
    """(source, rate) that bring each source's share of characters to its target weight.

    A source's target weight is its size in characters to the power
    ``exponent``: 1 leaves the mixture as it is, 0 makes all sources equal.
    The expected size of the whole stays the same. A null source is a source
    of its own; one without any text has rate 1.
    """
    sizes = docs.groupBy(F.col(source_column).alias("source")).agg(F.sum(F.length(text_column)).cast("double").alias("size"))
    sizes = stored(sizes.withColumn("weight", F.when(F.col("size") > 0, F.pow("size", F.lit(exponent))).otherwise(0.0)), "source-sizes")
    totals = sizes.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight")).first()
    rate = F.col("weight") / F.lit(totals["all_weight"]) * F.lit(totals["all_size"]) / F.col("size")
    return sizes.select("source", F.when(F.col("size") > 0, rate).otherwise(1.0).alias("rate"))


def _distribution(rate: Column) -> Column:
    """Chances of 0, of at most 1, of at most 2 ... copies, until what is left is too small to be drawn."""
    most = F.ceil(rate + 12 * F.sqrt(rate) + 30)
    start = F.struct((-rate).alias("log_chance"), F.array(F.exp(-rate)).alias("sums"))

    def step(so_far: Column, n: Column) -> Column:
        log_chance = so_far["log_chance"] + F.log(rate) - F.log(n)
        return F.struct(log_chance.alias("log_chance"), F.array_append(so_far["sums"], F.element_at(so_far["sums"], -1) + F.exp(log_chance)).alias("sums"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), most), start, step, lambda end: end["sums"])).otherwise(F.array(F.lit(1.0)))


def mixed(docs: DataFrame, rates: DataFrame, id_column: str = "doc_id", source_column: str = "source", seed: int = 17) -> DataFrame:
    """``docs`` with each row repeated to its source's rate (source, rate), all in a random order.

    Columns stay as they are. Sources missing from ``rates`` are left out.
    Rows with the same id and values are repeated equally often. Order is
    random over the whole result: rows go to a partition, and to a place in
    it, by a hash of the row and the copy's number.
    """
    taken = {c.lower() for c in docs.columns}
    rate_source, sums, copy = (next(n for n in (f"{name}{i}" for i in range(len(taken) + 1)) if n not in taken) for name in ("rate_source_", "sums_", "copy_"))
    chances = stored(rates.select(F.col("source").alias(rate_source), _distribution(F.col("rate")).alias(sums)), "repetition-chances")
    row = [F.xxhash64(F.lit(seed), F.col(id_column), *(F.col(c) for c, kind in docs.dtypes if kind == "string"))]
    point = F.shiftrightunsigned(row[0], 11) * F.lit(2.0**-53)
    copies = F.size(F.filter(F.col(sums), lambda s: s <= point))
    repeated = docs.join(chances, docs[source_column].eqNullSafe(chances[rate_source])).withColumn(
        copy, F.explode(F.sequence(F.lit(1), F.greatest(copies, F.lit(1))))
    )
    order = F.xxhash64(F.lit(seed + 1), *row, F.col(copy))
    kept = repeated.where(copies > 0).withColumn(copy, order).drop(rate_source, sums)
    return kept.repartition(F.col(copy)).sortWithinPartitions(copy).drop(copy)
