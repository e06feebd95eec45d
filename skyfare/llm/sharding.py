"""A uniform shuffle of a table into shards of exact sizes, in built-in Spark expressions.

A random order of all rows, cut into shards, sends from each partition to each
shard a number of rows that follows the multivariate hypergeometric
distribution. This communication matrix is drawn first, with exact row and
column sums. Every partition then permutes its rows and deals them out by its
row of the matrix, and every shard permutes what it gets. The result is as
random as one big sort by random keys, but sizes are exact, whole rows move
once, and no task sorts more than a small part of a shard.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skyfare.workspace import stored

#: Rows that one task permutes within a shard, on average.
SORTED_ROWS = 20_000


def _let(use: Callable[[Column], Column], **values: Column) -> Column:
    """``use`` applied to a struct of ``values``, each computed once however often it is used."""
    return F.element_at(F.transform(F.array(F.struct(*(v.alias(name) for name, v in values.items()))), use), 1)


def _unit(*key: Column) -> Column:
    """A number between 0 and 1 hashed from ``key``."""
    return (F.shiftrightunsigned(F.xxhash64(*key), 11) + 0.5) * F.lit(2.0**-53)


def hypergeometric(wanted: Column, others: Column, drawn: Column, *key: Column) -> Column:
    """How many of ``drawn`` rows out of ``wanted + others`` are wanted ones, drawn at random by ``key``.

    Outcomes are visited from the likeliest one upwards and then downwards,
    with chances relative to it. Each takes the place of the one held so far
    with its share of all chances up to then, which leaves every outcome held
    with its exact chance. Those over 12 standard deviations away are less
    likely than doubles can tell from 0, and are passed over.
    """
    total = F.greatest(wanted + others, F.lit(1)).cast("double")
    least, most = F.greatest(F.lit(0), drawn - others), F.least(wanted, drawn)
    mode = F.greatest(least, F.least(most, F.floor((drawn + 1.0) * (wanted + 1.0) / (total + 2.0))))
    reach = F.ceil(12 * F.sqrt(drawn * (wanted / total) * (others / total))) + 20

    def visited(m: Column) -> Column:
        def visit(so_far: Column, i: Column) -> Column:
            above = i <= m["above"]
            k = m["mode"] + F.when(above, i).otherwise(m["above"] - i)
            up = (wanted - k + 1.0) * (drawn - k + 1.0) / (k * (others - drawn + k + 0.0))  # chance of k over that of k - 1
            down = (k + 1.0) * (others - drawn + k + 1.0) / ((wanted - k) * (drawn - k + 0.0))  # chance of k over that of k + 1
            chance = F.when(above, so_far["chance"] * up).otherwise(F.when(i == m["above"] + 1, 1.0).otherwise(so_far["chance"]) * down)
            passed = so_far["passed"] + chance
            held = F.when(_unit(*key, k) * passed < chance, k).otherwise(so_far["held"])
            return F.struct(chance.alias("chance"), passed.alias("passed"), held.alias("held"))

        start = F.struct(F.lit(1.0).alias("chance"), F.lit(1.0).alias("passed"), m["mode"].alias("held"))
        steps = m["above"] + m["below"]
        return F.when(steps > 0, F.aggregate(F.sequence(F.lit(1).cast("bigint"), steps), start, visit)["held"]).otherwise(m["mode"])

    return _let(visited, mode=mode, above=F.least(most - mode, reach), below=F.least(mode - least, reach))


def communication_matrix(sizes: DataFrame, shards: int, seed: int = 17) -> DataFrame:
    """(part, counts): how many rows each part of ``sizes`` (part from 0, n) sends to each of ``shards`` shards.

    Counts of a part add up to its size; those of a shard to its share of all
    rows, at most one apart from the other shards'. All parts are split into
    halves, those again, and so on; each level draws how the rows of the first
    halves spread over the shards, all pairs of halves at once.
    """
    whole = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.coalesce(F.max("part"), F.lit(0)).alias("last")).first()
    levels = int(whole["last"]).bit_length()
    shares = [whole["rows"] // shards + (s < whole["rows"] % shards) for s in range(shards)]
    drawn = sizes.sparkSession.range(1).select(F.col("id").alias("node"), F.array(*(F.lit(n).cast("bigint") for n in shares)).alias("counts"))

    def next_shard(so_far: Column, share: Column) -> Column:
        """Rows that the first half sends to one more shard, given what is left of it and of both halves."""
        key = F.lit(seed), F.lit(level), F.col("node"), F.size(so_far["sent"])
        return _let(
            lambda now: F.struct(
                F.array_append(so_far["sent"], now["n"]).alias("sent"), (so_far["rows"] - now["n"]).alias("rows"), (so_far["both"] - share).alias("both")
            ),
            n=hypergeometric(share, so_far["both"] - share, so_far["rows"], *key),
        )

    for level in range(levels, 0, -1):
        halves = sizes.groupBy(F.shiftright("part", level - 1).alias("half")).agg(F.sum("n").alias("rows"))
        firsts = halves.where("half % 2 = 0").select(F.shiftright("half", 1).alias("node"), "rows")
        both = F.aggregate("counts", F.lit(0).cast("bigint"), lambda total, n: total + n)
        start = F.struct(F.array().cast("array<bigint>").alias("sent"), F.coalesce("rows", F.lit(0)).alias("rows"), both.alias("both"))
        split = drawn.join(firsts, "node", "left").select("node", "counts", F.aggregate("counts", start, next_shard)["sent"].alias("sent"))
        split = stored(split, "shard-counts")
        drawn = split.select((F.col("node") * 2).alias("node"), F.col("sent").alias("counts")).unionByName(
            split.select((F.col("node") * 2 + 1).alias("node"), F.zip_with("counts", "sent", lambda n, first: n - first).alias("counts"))
        )
        drawn = drawn.where(F.exists("counts", lambda n: n > 0))
    return drawn.withColumnRenamed("node", "part")


def shuffled(docs: DataFrame, shards: int, seed: int = 17) -> DataFrame:
    """``docs`` with the shard (from 0) and the slot in it (from 0, without gaps) of each row, in a uniformly random order.

    Shard sizes are at most one apart. All rows are kept, nulls, repeated and
    empty ones included; columns of ``docs`` named shard or slot are replaced.
    The order depends on ``seed`` and on how the rows were partitioned. An
    empty table gives an empty one.
    """
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    # Numbers given while writing stay the same when a task is repeated later.
    rows = stored(docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.monotonically_increasing_id().alias("id")), "rows-to-shuffle")
    partition = F.shiftright("id", 33)
    found = rows.groupBy(partition.alias("partition")).agg(F.count("*").alias("n"))
    size = found.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.coalesce(F.max("partition"), F.lit(0)).alias("last")).first()

    # Number and size of parts both grow with the square root of the table; a part is one or more whole partitions.
    together = max(1, round((size["last"] + 1) * 64 / max(1, size["rows"]) ** 0.5))
    part = F.floor(partition / together).alias("part")
    sizes = rows.groupBy(part).agg(F.count("*").alias("n"))
    sums = F.transform(F.sequence(F.lit(1), F.lit(max(1, shards - 1))), lambda s: F.aggregate(F.slice("counts", F.lit(1), s), F.lit(0).cast("bigint"), lambda a, n: a + n))
    cuts = stored(communication_matrix(sizes, shards, seed).select("part", sums.alias("cuts")), "shard-cuts")

    # A part's random order is that of its hashed ids. The ids' hashes at the cuts tell every row its shard.
    key = F.xxhash64(F.lit(seed), F.col("id"))  # one-to-one for 64-bit numbers, so without ties
    place = F.row_number().over(Window.partitionBy("part").orderBy("key"))
    ordered = rows.select(part, key.alias("key")).withColumn("place", place.cast("bigint")).join(cuts, "part")
    at_cut = ordered.where(F.array_contains("cuts", F.col("place"))).groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("place", "key"))).alias("keys"))
    bounds = cuts.join(at_cut, "part", "left").select("part", F.transform("cuts", lambda c: F.col("keys")[c]).alias("bounds"))
    bounds = stored(bounds, "shard-bounds")
    shard = F.size(F.filter("bounds", lambda b: b.isNull() | (b < F.col("key")))) if shards > 1 else F.lit(0)

    pieces = max(1, -(-size["rows"] // (shards * SORTED_ROWS)))
    second = F.xxhash64(F.lit(seed + 1), F.col("id"))
    sent = rows.select("row", "id", part, key.alias("key")).join(bounds, "part")
    sent = sent.select("row", shard.alias("shard"), second.alias("key"), F.pmod(second, F.lit(pieces)).alias("piece"))
    earlier = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = sent.groupBy("shard", "piece").agg(F.count("*").alias("n")).select("shard", "piece", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("key"))
    placed = sent.withColumn("within", within).join(stored(starts, "shard-pieces"), ["shard", "piece"])
    return placed.select("row.*", "shard", (F.col("start") + F.col("within") - 1).alias("slot"))
