"""Hard negatives for contrastive training, from exact inner products in residue arithmetic.

Whole-number vectors are multiplied as matrices modulo several small primes.
Each product stays so small that 32-bit floats hold it exactly, which lets the
fastest matrix multiplication do integer work; the Chinese remainder theorem
puts the signed scores together from their residues. For each anchor and each
of its nearest rows of the same label, the rows of other labels that score a
little less than that positive are its hard negatives.

Anchors meet all other rows block by block, so no task holds more than one
block of each. Scores are computed twice, first for the positives and then for
the windows below them, which is far cheaper than keeping them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skyfare.workspace import stored

#: Rows and anchors that meet in one task, and scores that are held at a time.
BLOCK_ROWS, BLOCK_ANCHORS, HELD_SCORES = 4096, 8192, 2_000_000

#: Components multiplied in one go. Whole numbers up to 2**24 are exact in 32-bit floats.
CHUNK, EXACT = 1024, 2**24

#: Marks rows that take no part in a selection; no score is as low.
NONE = np.iinfo(np.int64).min


def moduli(width: int, largest_score: int) -> list[int]:
    """The fewest, largest primes whose products of ``width`` residues are exact and that tell all scores apart."""
    if largest_score >= 2**60:
        raise ValueError("inner products do not fit into 61 bits; scale the vectors down")
    most = 2 * int((EXACT // max(1, min(width, CHUNK))) ** 0.5) + 1
    chosen, product = [], 1
    for p in range(min(most, 4093), 2, -1):
        if product > 2 * largest_score:
            break
        if all(p % q for q in range(2, int(p**0.5) + 1)):
            chosen.append(p)
            product *= p
    return chosen


def _residues(table: np.ndarray, p: int) -> np.ndarray:
    """Residues nearest to 0."""
    rest = table % p
    return np.where(rest > p // 2, rest - p, rest).astype(np.float32)


def exact_products(left: np.ndarray, right: np.ndarray, primes: list[int]) -> np.ndarray:
    """``left @ right.T`` of whole-number tables, from float products modulo each prime."""
    digits: list[np.ndarray] = []
    for i, p in enumerate(primes):
        rest = np.zeros((len(left), len(right)), np.int32)
        for start in range(0, left.shape[1], CHUNK):
            part = slice(start, start + CHUNK)
            rest = (rest + (_residues(left[:, part], p) @ _residues(right[:, part], p).T).astype(np.int32)) % p
        # The next digit of the score in the mixed base of the primes so far.
        for q, digit in zip(primes, digits):
            rest = (rest - digit) * pow(q, -1, p) % p
        digits.append(rest)
    score = np.zeros((len(left), len(right)), np.int64)
    for p, digit in zip(reversed(primes), reversed(digits)):
        score = score * p + digit
    product = int(np.prod([int(p) for p in primes], dtype=object)) if primes else 1
    return score - (score > product // 2) * product


def _first(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``k`` highest scores, in order; of equal ones the leftmost. :data:`NONE` never counts."""
    if scores.shape[1] > k:
        least = -np.partition(-np.maximum(scores, NONE + 1), k - 1, axis=1)[:, k - 1 : k]
        row, column = np.nonzero((scores >= least) & (scores != NONE))
    else:
        row, column = np.nonzero(scores != NONE)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def _table(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    table = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(table, vectors):
        row[: len(v)] = v
    return table


def _per_block(width: int, primes: list[int], pick: Callable[[pd.DataFrame, pd.DataFrame, np.ndarray], pd.DataFrame], columns: list[str]):
    """A function of a block of rows and a block of anchors that applies ``pick`` to some anchors and their scores at a time."""

    def searched(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        table, found = _table(rows["vector"], width), []
        step = max(1, HELD_SCORES // max(1, len(rows)))
        for start in range(0, len(anchors) if len(rows) else 0, step):
            some = anchors.iloc[start : start + step]
            found.append(pick(rows, some, exact_products(_table(some["anchor_vector"], width), table, primes)))
        return pd.concat(found) if found else pd.DataFrame({c: [] for c in columns}, dtype=np.int64)

    return searched


def mine(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), rank from 1.

    Both inputs have vec_id, label and vector, whole numbers as from
    ``vector_topk.scaled``; other columns are ignored. An anchor's positives
    are the ``positives`` rows of its label with the highest inner products.
    The negatives of a positive are the ``negatives`` best rows of other labels
    between ``low`` and ``high`` percent of its score. Ties go to the smaller
    vec_id. Rows with a null id, label or vector take no part, repeated rows
    count once, an id names one row, and an anchor is never compared with rows
    of its own id.
    Anchors without positives, and positives without negatives, give no rows.
    """
    whole = "vec_id is not null and label is not null and vector is not null"
    rows = rows.where(whole).select("vec_id", "label", "vector").distinct()
    anchors = anchors.where(whole).select("vec_id", "label", "vector").distinct()
    anchors = anchors.toDF("anchor_id", "anchor_label", "anchor_vector")
    rows, anchors = stored(rows, "candidates"), stored(anchors, "anchors")

    square = lambda vector: F.aggregate(vector, F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    size = lambda df, v: df.agg(F.count("*").alias("n"), F.max(square(v)).alias("square"), F.max(F.size(v)).alias("width")).first()
    all_rows, all_anchors = size(rows, "vector"), size(anchors, "anchor_vector")
    width = max(1, all_rows["width"] or 0, all_anchors["width"] or 0)
    primes = moduli(width, int(((all_rows["square"] or 0) * (all_anchors["square"] or 0)) ** 0.5 * 1.001) + 1)
    row_blocks, anchor_blocks = -(-all_rows["n"] // BLOCK_ROWS) or 1, -(-all_anchors["n"] // BLOCK_ANCHORS) or 1

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda n, *of: F.pmod(F.xxhash64(*of), F.lit(n)).cast("int")
    met = rows.withColumn("row_block", block(row_blocks, "vec_id", "vector")).withColumn("anchor_block", every(anchor_blocks))
    met = met.groupBy("row_block", "anchor_block")

    def search(asked: DataFrame, pick, schema: str) -> DataFrame:
        """``pick`` applied wherever a block of rows meets a block of anchors."""
        asked = asked.withColumn("of_block", block(anchor_blocks, "anchor_id")).withColumn("with_block", every(row_blocks))
        names = [part.split()[0] for part in schema.split(", ")]
        return met.cogroup(asked.groupBy("with_block", "of_block")).applyInPandas(_per_block(width, primes, pick, names), schema)

    def same_label(block_rows: pd.DataFrame, some: pd.DataFrame, scores: np.ndarray) -> pd.DataFrame:
        ids, labels = block_rows["vec_id"].to_numpy(), block_rows["label"].to_numpy()
        own = some["anchor_id"].to_numpy()
        fit = (labels == some["anchor_label"].to_numpy()[:, None]) & (ids != own[:, None])
        at, of = _first(np.where(fit, scores, NONE), positives)
        return pd.DataFrame({"anchor_id": own[at], "positive_id": ids[of], "positive_score": scores[at, of]})

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = search(anchors, same_label, "anchor_id bigint, positive_id bigint, positive_score bigint")
    near = near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    near = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("near"))
    near = near.select("anchor_id", F.col("near.positive_id").alias("positive_ids"), F.col("near.positive_score").alias("positive_scores"))
    asked = stored(anchors.join(near, "anchor_id"), "anchors-with-positives")

    def just_below(block_rows: pd.DataFrame, some: pd.DataFrame, scores: np.ndarray) -> pd.DataFrame:
        ids, labels = block_rows["vec_id"].to_numpy(), block_rows["label"].to_numpy()
        own = some["anchor_id"].to_numpy()
        other = (labels != some["anchor_label"].to_numpy()[:, None]) & (ids != own[:, None])
        found = []
        for place in range(positives):
            has = np.flatnonzero(some["positive_ids"].map(len).to_numpy() > place)
            positive = np.array([p[place] for p in some["positive_ids"].iloc[has]], np.int64)
            top = np.array([p[place] for p in some["positive_scores"].iloc[has]], np.int64)
            here = scores[has]
            # Bounds in whole numbers: the least score at or above low %, the greatest at or below high %.
            least, most = -(-low * top // 100), high * top // 100
            fit = other[has] & (here >= least[:, None]) & (here <= most[:, None])
            at, of = _first(np.where(fit, here, NONE), negatives)
            found.append(pd.DataFrame({
                "anchor_id": own[has][at], "positive_id": positive[at], "negative_id": ids[of],
                "positive_score": top[at], "negative_score": here[at, of],
            }))
        return pd.concat(found)

    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    columns = "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint"
    return (
        search(asked, just_below, columns)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
