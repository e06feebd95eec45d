"""Probability of texts by context-tree weighting over bytes, learned from a collection.

Each byte is eight binary decisions. A decision is predicted from the bytes
before it: every context length from none to :data:`DEPTH` has its own
Krichevsky-Trofimov estimate, and the estimates are mixed by how well each
subtree of longer contexts explains the collection.

Counts are gathered for the whole collection and only what a block of texts
uses goes back to it, so no task and no broadcast holds the model, which
grows with the collection. The one table sent to all tasks covers contexts of
at most one byte: 65,536 entries whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.llm.shingles import word_hashes
from skyfare.workspace import stored

#: Bytes of context. A gram is a context and the byte after it, in DEPTH + 1 bytes of a long.
DEPTH = 4
#: UTF-8 bytes of text that one task holds (one text may be longer), and that it works on at a time.
BLOCK_BYTES, PIECE_BYTES = 24_000_000, 2_000_000
#: Word ids are negative, grams are not; this word ends every text.
END = -(1 << 62)

_BITS = np.arange(8)


def _pieces(texts: pd.Series) -> Iterator[list[bytes]]:
    batch, size = [], 0
    for text in texts:
        batch.append((text or "").encode())
        size += len(batch[-1])
        if size >= PIECE_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words, and how many each text has."""
    starts, hashes = word_hashes(np.frombuffer(b" ".join(texts), np.uint8))
    ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
    return hashes.view(np.int64) | np.int64(-(1 << 63)), np.diff(ends, prepend=0)


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The gram ending at each byte, and bounds of each text with its end: zeros stand before texts and after the last."""
    gap = bytes(DEPTH)
    data = np.frombuffer(gap + gap.join(texts) + gap, np.uint8)
    grams = np.zeros(len(data) - DEPTH, np.int64)
    for k in range(DEPTH + 1):
        grams = (grams << 8) | data[k : k + len(grams)]
    sizes = np.array([len(t) for t in texts])
    starts = np.concatenate([[0], np.cumsum(sizes + DEPTH)[:-1]])
    return grams, np.stack([starts, starts + sizes + 1], axis=1)


def _count_units(block: pd.DataFrame) -> pd.DataFrame:
    """(block, unit, n): every word and gram of a block, with its count in the texts to learn from."""
    units, counts = [], []
    for learned, texts in block.groupby("learned")["text"]:
        for piece in _pieces(texts):
            grams, bounds = _grams(piece)
            grams = np.delete(grams, np.concatenate([np.arange(e, s) for e, s in zip(bounds[:-1, 1], bounds[1:, 0])] or [np.empty(0, int)]))
            for found in (np.append(_words(piece)[0], np.full(len(piece), END)), grams):
                unit, n = np.unique(found, return_counts=True)
                units.append(unit)
                counts.append(n * int(learned))
    unit, place = np.unique(np.concatenate(units), return_inverse=True)
    n = np.bincount(place, np.concatenate(counts)).astype(np.int64)
    return pd.DataFrame({"block": block["block"].iloc[0], "unit": unit, "n": n})


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, eight steps up from x > 0, where it is exact to double precision."""
    up = x + 8
    series = (up - 0.5) * np.log(up) - up + 0.5 * np.log(2 * np.pi) + 1 / (12 * up) - 1 / (360 * up**3) + 1 / (1260 * up**5)
    return series - np.log(np.prod([x + k for k in range(8)], axis=0))


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _decisions(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each gram and bit of its last byte: the bits before it (with a leading 1), and the bit."""
    last = (grams & 255)[:, None]
    return (1 << _BITS) | (last >> (8 - _BITS)), (last >> (7 - _BITS)) & 1


def _subtree(grams: np.ndarray, n: np.ndarray) -> list[dict[str, np.ndarray]]:
    """Nodes of contexts of 2 bytes, 3 ... DEPTH, from all grams that share their last two context bytes.

    Each level has its keys, the node of every decision, counts, the log
    estimate and the log weighted probability of the subtree.
    """
    before, bit = _decisions(grams)
    weights = np.repeat(n, 8).astype(float)
    levels: list[dict[str, np.ndarray]] = []
    for depth in range(DEPTH, 1, -1):
        context = (grams >> 8) & ((1 << 8 * depth) - 1)
        key, first, node = np.unique(((context[:, None] << 8) | before).ravel(), return_index=True, return_inverse=True)
        ones = np.bincount(node, weights * bit.ravel(), len(key))
        zeros = np.bincount(node, weights, len(key)) - ones
        estimate = weighted = _log_estimate(zeros, ones)
        if levels:
            longer = np.bincount(node[levels[-1]["first"]], levels[-1]["weighted"], len(key))
            weighted = np.logaddexp(estimate, longer) - np.log(2)
        levels.append({"key": key, "first": first, "node": node, "zeros": zeros, "ones": ones, "estimate": estimate, "weighted": weighted})
    return levels[::-1]


def _near_nodes(group: pd.DataFrame) -> pd.DataFrame:
    top = _subtree(group["unit"].to_numpy(), group["n"].to_numpy())[0]
    return pd.DataFrame({"key": top["key"] & 0xFFFF, "zeros": top["zeros"], "ones": top["ones"], "longer": top["weighted"]})


def _short_contexts(near: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """What contexts of no and of one byte add to the chance of a 1, and the weight they leave to longer ones.

    ``near`` has, per last byte and earlier bits, the counts and the summed
    log probabilities of the contexts of two bytes.
    """
    table = np.zeros((3, 1 << 16))
    table[:, near["key"].to_numpy()] = near[["zeros", "ones", "longer"]].to_numpy(float).T
    added, left = np.zeros(1 << 16), np.ones(1 << 16)
    zeros, ones, longer = table
    estimate = _log_estimate(zeros, ones)
    weighted = np.logaddexp(estimate, longer) - np.log(2)
    all_zeros, all_ones, all_longer = (np.tile(x.reshape(256, 256).sum(axis=0), 256) for x in (zeros, ones, weighted))
    all_estimate = _log_estimate(all_zeros, all_ones)
    all_weighted = np.logaddexp(all_estimate, all_longer) - np.log(2)
    for z, o, e, w in ((all_zeros, all_ones, all_estimate, all_weighted), (zeros, ones, estimate, weighted)):
        own = np.exp(e - np.log(2) - w)
        added += left * own * (o + 0.5) / (z + o + 1)
        left *= 1 - own
    return added, left


def _gram_scores(added: np.ndarray, left: np.ndarray):
    def scored(group: pd.DataFrame) -> pd.DataFrame:
        """Log10 probability of each gram's last byte after its context."""
        grams = group["unit"].to_numpy()
        before, bit = _decisions(grams)
        near = ((grams[:, None] & 0xFF00) | before).ravel()
        chance, rest = added[near], left[near]
        levels = _subtree(grams, group["n"].to_numpy())
        for level in levels:
            own = np.ones(len(level["key"])) if level is levels[-1] else np.exp(level["estimate"] - np.log(2) - level["weighted"])
            one = (level["ones"] + 0.5) / (level["zeros"] + level["ones"] + 1)
            chance = chance + rest * (own * one)[level["node"]]
            rest = rest * (1 - own)[level["node"]]
        chance = chance.reshape(-1, 8)
        return pd.DataFrame({"unit": grams, "value": np.log10(np.where(bit == 1, chance, 1 - chance)).sum(axis=1)})

    return scored


class _Lookup:
    """Values by key for many keys at once: one probe of a table, then a search for those that shared a slot."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: float):
        order = np.argsort(keys)
        self.keys, self.values, self.missing = keys[order], np.append(values[order], missing), missing
        self.shift = np.uint64(64 - max(4, int(len(keys) * 4).bit_length()))
        self.slots = np.full(1 << int(64 - int(self.shift)), len(keys), np.int64)
        self.slots[self._slot(self.keys)] = np.arange(len(keys))
        self.checked = np.append(self.keys, np.int64(0))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def __call__(self, asked: np.ndarray) -> np.ndarray:
        place = self.slots[self._slot(asked)]
        astray = np.flatnonzero((self.checked[place] != asked) | (place == len(self.keys)))
        found = np.searchsorted(self.keys, asked[astray])
        place[astray] = np.where(self.checked[found] == asked[astray], found, len(self.keys))
        return self.values[place]


def _score_block(block: pd.DataFrame, values: pd.DataFrame) -> pd.DataFrame:
    unit, value = values["unit"].to_numpy(), values["value"].to_numpy()
    count_of = _Lookup(unit[unit < 0], value[unit < 0], 0.0)
    score_of = _Lookup(unit[unit >= 0], value[unit >= 0], np.log10(1 / 256))
    end = count_of(np.array([END]))[0]
    columns = []
    for piece in _pieces(block["text"]):
        words, sizes = _words(piece)
        counts, of = count_of(words), np.repeat(np.arange(len(piece)), sizes)
        known = np.bincount(of, counts > 0, len(piece)) + (end > 0)
        logs = np.bincount(of, np.log10(counts + 0.5), len(piece)) + np.log10(end + 0.5)
        grams, bounds = _grams(piece)
        scores = np.add.reduceat(np.append(score_of(grams), 0.0), bounds.ravel())[::2]
        columns.append((sizes + 1, known.astype(np.int64), logs, scores))
    n_tokens, n_known, logs, scores = map(np.concatenate, zip(*columns))
    return pd.DataFrame({"id": block["id"].to_numpy(), "learned": block["learned"], "n_tokens": n_tokens, "n_known": n_known, "log_counts": logs, "score": scores})


def score_texts(docs: DataFrame, learn_from, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, held_out, n_tokens, n_known, train_tokens, base_score, score), one row per row of ``docs``.

    ``learn_from`` is a condition on ``docs`` that says which texts the models
    learn; the others are held out. ``score`` is the log10 probability of the
    text's bytes and its end by context-tree weighting. ``base_score`` is that
    of its words (with A-Z as a-z) and an end by their frequency alone, half a
    count added to each; ``n_known`` of its ``n_tokens`` occur in the
    ``train_tokens`` learned. A null text counts as empty. Without any text
    to learn from, bytes are equally likely.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"), learn_from.alias("learned"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    docs = docs.withColumn("block", F.pmod(F.xxhash64("id", F.length("text")), F.lit(1 + size // BLOCK_BYTES)).cast("int"))
    units = stored(docs.groupBy("block").applyInPandas(_count_units, "block int, unit bigint, n bigint"), "block-units")
    totals = stored(units.groupBy("unit").agg(F.sum("n").alias("n")), "text-units")
    learned = totals.where("unit < 0 and n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct")).first()

    grams = totals.where("unit >= 0").select("unit", "n")
    by_context = grams.groupBy(F.shiftright("unit", 8).bitwiseAND(0xFFFF))
    near = by_context.applyInPandas(_near_nodes, "key int, zeros double, ones double, longer double")
    near = near.groupBy("key").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("longer").alias("longer"))
    scores = by_context.applyInPandas(_gram_scores(*_short_contexts(near.toPandas())), "unit bigint, value double")
    values = stored(totals.where("unit < 0").select("unit", F.col("n").cast("double").alias("value")).unionByName(scores), "unit-values")
    needed = units.select("block", "unit").join(values, "unit")
    parts = docs.groupBy("block").cogroup(needed.groupBy("block")).applyInPandas(
        _score_block, "id bigint, learned boolean, n_tokens bigint, n_known bigint, log_counts double, score double"
    )
    spread = float(np.log10(learned["tokens"] + 0.5 * (learned["distinct"] + 1)))
    return parts.select(
        F.col("id").alias(id_column), (~F.col("learned")).alias("held_out"), "n_tokens", "n_known",
        F.lit(learned["tokens"]).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * spread).alias("base_score"),
        "score",
    )
