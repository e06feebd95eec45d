"""Exact top-k search by inner product with a pivot-distance index.

Vectors get one more coordinate that makes them all equally long; then the
largest inner product is the smallest distance. Each vector is kept under
its nearest pivot, sorted by the distance to it, and the order is cut into
rings. A query first searches the ring it would lie in, which gives it a
score to beat. By the triangle inequality a ring, or a vector in it, whose
distance to the pivot differs too much from the query's cannot beat it, so
only rings near the query's own distance are searched, and of them only the
vectors within the bound. Queries that lie close together are scored as one
matrix product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skyfare.workspace import stored

#: Most pivots, vectors a ring aims to hold at most, and queries scored in one matrix product.
PIVOTS, RING_VECTORS, BLOCK = 64, 20_000, 128
#: Queries that meet a ring in one task.
RING_QUERIES = 5000

FOUND = "query_id bigint, vec_id bigint, score bigint"


def scaled(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component; null for a null vector or one with a null, infinite or undefined component."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~F.coalesce(odd, F.lit(True)), whole)


def _padded(vectors: list, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    table = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(table, vectors):
        row[: len(v)] = v
    return table


def _nearest(vector: Column, pivots: np.ndarray, length: float) -> Column:
    """Nearest pivot of a stored vector and its distance; ``length`` is what the extra coordinate brings all vectors to."""

    @F.arrow_udf("struct<pivot:int,distance:double>")
    def keyed(vectors: pa.Array) -> pa.Array:
        table = _padded(vectors.to_pylist(), pivots.shape[1] - 1).astype(float)
        extra = np.sqrt(np.maximum(0, length**2 - (table**2).sum(axis=1)))
        distances = _distances(np.column_stack([table, extra]), pivots)
        nearest = distances.argmin(axis=1)
        return pa.StructArray.from_arrays([pa.array(nearest.astype(np.int32)), pa.array(distances[np.arange(len(table)), nearest])], ["pivot", "distance"])

    return keyed(vector)


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (rows**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(0, squares))


def _to_pivots(vector: Column, pivots: np.ndarray) -> Column:
    """Distances of a query, whose extra coordinate is 0, to all pivots."""

    @F.arrow_udf("array<double>")
    def measured(vectors: pa.Array) -> pa.Array:
        table = _padded(vectors.to_pylist(), pivots.shape[1] - 1).astype(float)
        return pa.array(list(_distances(np.column_stack([table, np.zeros(len(table))]), pivots)), pa.list_(pa.float64()))

    return measured(vector)


def _search_ring(k: int, width: int, length: float):
    def searched(ring: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        """The best ``k`` vectors of one ring for each query, without those below its least score."""
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)]
        ring, queries = ring.sort_values("distance"), queries.sort_values("distance")
        distances, ids, table = ring["distance"].to_numpy(), ring["vec_id"].to_numpy(), _padded(ring["vector"].tolist(), width)
        asked, own = _padded(queries["vector"].tolist(), width), queries["query_id"].to_numpy()
        at, least = queries["distance"].to_numpy(), queries["least"].fillna(-np.inf).to_numpy(float)
        squares = (asked.astype(float) ** 2).sum(axis=1)
        if length * np.sqrt(squares.max(initial=0)) < 2**52:
            # Doubles hold every sum on the way exactly, and their matrix product is many times faster.
            table, asked = table.astype(float), asked.astype(float)
        reach = np.sqrt(np.maximum(0, length**2 + squares + 2 - 2 * least))
        for i in range(0, len(asked), BLOCK):
            block = slice(i, i + BLOCK)
            near = slice(np.searchsorted(distances, (at - reach)[block].min()), np.searchsorted(distances, (at + reach)[block].max(), "right"))
            scores = asked[block] @ table[near].T
            allowed = (scores >= least[block, None]) & (ids[near] != own[block, None])
            if scores.shape[1] > k + 1:
                # The query itself may be among the first k + 1.
                allowed &= scores >= np.partition(scores, -k - 1, axis=1)[:, -k - 1, None]
            row, column = np.nonzero(allowed)
            best = pd.DataFrame({"query_id": own[block][row], "vec_id": ids[near][column], "score": scores[row, column].astype(np.int64)})
            found.append(best.sort_values(["score", "vec_id"], ascending=[False, True]).groupby("query_id").head(k))
        return pd.concat(found)

    return searched


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products of each query with vectors of other ids.

    Both inputs have vec_id and vector, whole numbers as from :func:`scaled`;
    null vectors take no part. Ties go to the smaller vec_id. A query with
    fewer candidates gets them all. Equal vectors are searched once: only the
    ``k + 1`` smallest ids among them can be in a result.
    """
    vectors = vectors.where("vector is not null and vec_id is not null").select("vec_id", "vector").distinct()
    queries = queries.where("vector is not null and vec_id is not null").select(F.col("vec_id").alias("query_id"), "vector").distinct()
    copies = Window.partitionBy("vector").orderBy("vec_id")
    kept = stored(vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    sizes = kept.agg(F.count("*").alias("n"), F.max(squares).alias("square"), F.max(F.size("vector")).alias("width")).first()
    n, length, width = sizes["n"], float(np.sqrt(sizes["square"] or 0)), sizes["width"] or 0

    # A bounded sample serves as pivots; which vectors they are changes only the speed.
    chosen = kept.orderBy(F.xxhash64("vec_id")).limit(PIVOTS).toPandas()
    table = _padded(chosen["vector"].tolist(), width).astype(float) if n else np.zeros((1, width))
    pivots = np.column_stack([table, np.sqrt(np.maximum(0, length**2 - (table**2).sum(axis=1)))])

    keyed = stored(kept.withColumn("key", _nearest(F.col("vector"), pivots, length)).select("vec_id", "vector", "key.*"), "nearest-pivots")
    largest = keyed.groupBy("pivot").count().agg(F.max("count")).first()[0] or 0
    per_pivot = max(1, -(-largest // RING_VECTORS))
    cuts = keyed.groupBy("pivot").agg(F.percentile_approx("distance", [i / per_pivot for i in range(1, per_pivot)] or [1.0]).alias("cuts"))
    cuts = stored(cuts, "ring-cuts")
    index = keyed.join(cuts, "pivot").withColumn("ring", F.size(F.filter("cuts", lambda c: c < F.col("distance")))).drop("cuts")
    rings = index.groupBy("pivot", "ring").agg(F.min("distance").alias("nearest"), F.max("distance").alias("furthest"))

    asked = stored(queries.withColumn("distances", _to_pivots(F.col("vector"), pivots)), "queries")
    reached = asked.select("query_id", "vector", F.posexplode("distances").alias("pivot", "distance"))
    search = _search_ring(k, width, length)
    # About one task a ring: the work lies in the products, which the size of the rows does not show.
    tasks = max(len(pivots), n // RING_VECTORS)

    def results(questions: DataFrame) -> DataFrame:
        """Rings searched for the queries that reach them; a ring that many reach is searched by several tasks."""
        parts = questions.groupBy("pivot", "ring").agg(F.ceil(F.count("*") / RING_QUERIES).cast("int").alias("parts"))
        own_part = F.pmod(F.xxhash64("query_id"), "parts").cast("int").alias("part")
        dealt = questions.join(parts, ["pivot", "ring"]).select(*questions.columns, own_part)
        parts = parts.toDF("pivot", "ring", "parts")  # columns apart from those already in the other input
        held = index.join(parts, ["pivot", "ring"]).select(*index.columns, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
        ring = ["pivot", "ring", "part"]
        held, dealt = held.repartition(tasks, *ring), dealt.repartition(tasks, *ring)
        return held.groupBy(*ring).cogroup(dealt.groupBy(*ring)).applyInPandas(search, FOUND)

    home = asked.withColumn("key", _nearest(F.col("vector"), pivots, length)).select("query_id", "vector", "distances", "key.*")
    home = home.join(cuts, "pivot").withColumn("ring", F.size(F.filter("cuts", lambda c: c < F.col("distance"))))
    home = home.withColumn("distance", F.col("distances")[F.col("pivot")]).select("query_id", "vector", "pivot", "ring", "distance", F.lit(None).cast("double").alias("least"))
    home = stored(home, "home-rings")
    first = stored(results(home), "first-ring")
    to_beat = first.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).cast("double").alias("least"))

    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    gap = F.greatest(F.col("distance") - F.col("furthest"), F.col("nearest") - F.col("distance"), F.lit(0.0))
    open_rings = stored(
        reached.join(to_beat, "query_id", "left")
        .join(rings, "pivot")
        .where(F.col("least").isNull() | ((F.lit(length**2) + square - gap * gap) / 2 + 1 >= F.col("least")))
        .join(home.select("query_id", "pivot", "ring"), ["query_id", "pivot", "ring"], "left_anti")
        .select("query_id", "vector", "pivot", "ring", "distance", "least"),
        "ring-queries",
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        first.unionByName(results(open_rings))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
