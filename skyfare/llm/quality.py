"""Text quality by a generalised additive model with pairwise interactions.

Each feature of a text has a lookup table over its bins, and so have the
pairs of features that help most. The tables are learned by boosting shallow
trees on one feature after the other, round and round, and a score is the sum
of the looked-up values. Learning takes a bounded sample of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "log_bytes", "log_words", "word_length", "distinct_words", "commonest_word", "short_words", "line_words", "repeated_lines",
    "letters", "capitals", "digits", "spaces", "stops", "signs", "brackets", "bars", "non_ascii", "commonest_sign",
)
BINS, PAIR_BINS = 32, 8

_BYTES = {
    "capitals": range(65, 91), "digits": range(48, 58), "spaces": b" \t\n\r", "stops": b".,;:!?",
    "signs": b"#$%&*+=@^~", "brackets": b"<>[]{}()", "bars": b"|_/\\", "non_ascii": range(128, 256),
}


def text_features(text: str | None) -> list[float]:
    """The features named in :data:`FEATURES`: sizes, and shares of all bytes, words or lines; 0 for an empty text."""
    data = (text or "").encode()
    words, lines = data.split(), data.splitlines()
    if not words:
        return [0.0] * len(FEATURES)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    share = {name: counts[list(of)].sum() / len(data) for name, of in _BYTES.items()}
    distinct = set(words)
    sample_word = max(distinct, key=len)
    signs = counts[list(b"#$%&*+=@^~|!")]
    return [
        np.log(len(data)), np.log(len(words)), len(data) / len(words), len(distinct) / len(words), len(sample_word) / len(data),
        sum(len(w) < 4 for w in distinct) / len(distinct), np.log(len(words) / max(1, len(lines))), 1 - len(set(lines)) / max(1, len(lines)),
        (counts[65:91].sum() + counts[97:123].sum()) / len(data), *share.values(), signs.max() / len(data),
    ]


def features(text: Column) -> Column:
    """Array of :func:`text_features` of each text."""

    @F.arrow_udf("array<double>")
    def computed(texts: pa.Array) -> pa.Array:
        return pa.array((text_features(t.as_py()) for t in texts), pa.list_(pa.float64()))

    return computed(text)


def _cut(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


@dataclass
class AdditiveModel:
    """Bin bounds of each feature, a table of log odds for each, and tables for pairs of features."""

    base: float
    bounds: list[np.ndarray]
    pair_bounds: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of features."""
        total = np.full(len(rows), self.base)
        for i, table in enumerate(self.tables):
            total += table[np.searchsorted(self.bounds[i], rows[:, i], side="right")]
        for (i, j), table in self.pairs.items():
            total += table[tuple(np.searchsorted(self.pair_bounds[k], rows[:, k], side="right") for k in (i, j))]
        return 1 / (1 + np.exp(-total))


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray, leaves: int = 3, smoothing: float = 5.0) -> np.ndarray:
    """Value per bin of a tree that cuts the bins into at most ``leaves`` runs, best cut first."""
    g, w = (np.concatenate([[0.0], np.cumsum(x)]) for x in (gradient, weight))
    gain = lambda a, b: (g[b] - g[a]) ** 2 / (w[b] - w[a] + smoothing)
    cuts = [0, len(gradient)]
    for _ in range(leaves - 1):
        options = [(gain(a, m) + gain(m, b) - gain(a, b), m) for a, b in zip(cuts, cuts[1:]) for m in range(a + 1, b)]
        if not options or (best := max(options))[0] <= 1e-9:
            break
        cuts = sorted([*cuts, best[1]])
    leaf = [(g[b] - g[a]) / (w[b] - w[a] + smoothing) for a, b in zip(cuts, cuts[1:])]
    return np.repeat(leaf, np.diff(cuts))


def fit(rows: np.ndarray, labels: np.ndarray, rounds: int = 150, pairs: int = 6, rate: float = 0.15) -> AdditiveModel:
    """Learn the tables: all features in turn for ``rounds`` rounds, then the ``pairs`` pairs that explain most of what is left.

    With a single label, or no rows, every text gets that label's smoothed share.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    rows = rows.reshape(-1, len(FEATURES))
    bounds, pair_bounds = ([_cut(column, n) for column in rows.T] if len(rows) else [np.empty(0)] * len(FEATURES) for n in (BINS, PAIR_BINS))
    model = AdditiveModel(float(np.log(share / (1 - share))), bounds, pair_bounds, [np.zeros(len(b) + 1) for b in bounds])
    if len(np.unique(labels)) < 2:
        return model
    binned = [np.searchsorted(b, column, side="right") for b, column in zip(bounds, rows.T)]
    total = np.full(len(rows), model.base)
    for _ in range(rounds):
        for table, bins in zip(model.tables, binned):
            chance = 1 / (1 + np.exp(-total))
            step = rate * _shallow_tree(*(np.bincount(bins, x, len(table)) for x in (labels - chance, chance * (1 - chance))))
            table += step
            total += step[bins]
    coarse = [np.searchsorted(b, column, side="right") for b, column in zip(pair_bounds, rows.T)]

    def cells(i: int, j: int) -> np.ndarray:
        return coarse[i] * (len(pair_bounds[j]) + 1) + coarse[j]

    def newton(i: int, j: int) -> tuple[float, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        n = (len(pair_bounds[i]) + 1) * (len(pair_bounds[j]) + 1)
        g, w = (np.bincount(cells(i, j), x, n) for x in (labels - chance, chance * (1 - chance)))
        return float((g**2 / (w + 5.0)).sum()), g / (w + 5.0)

    best = sorted(combinations(range(len(FEATURES)), 2), key=lambda p: -newton(*p)[0])[:pairs]
    model.pairs = {(i, j): np.zeros((len(pair_bounds[i]) + 1, len(pair_bounds[j]) + 1)) for i, j in best}
    for _ in range(rounds // 5):
        for (i, j), table in model.pairs.items():
            step = rate * newton(i, j)[1]
            table += step.reshape(table.shape)
            total += step[cells(i, j)]
    return model


def learn(labelled: DataFrame, most_rows: int = 40_000) -> AdditiveModel:
    """Fit on about ``most_rows`` rows of ``labelled`` (features, label 0 or 1), chosen at random; nulls are passed over.

    Rows are chosen by a hash of all their columns. With an id among them,
    copies of a text are chosen one by one, like any other rows.
    """
    labelled = labelled.where("label in (0, 1) and features is not null")
    share = most_rows / max(1, labelled.count())
    point = F.pmod(F.xxhash64(*labelled.columns), F.lit(1 << 30)) / float(1 << 30)
    sample = labelled.where(point < share).select("features", "label").toPandas()
    rows = np.array(sample["features"].tolist(), float)
    order = np.lexsort(rows.T) if len(rows) else slice(0)
    return fit(rows[order], sample["label"].to_numpy(float)[order])


def score(computed: Column, model: AdditiveModel) -> Column:
    """Chance of label 1 by the features of each text."""

    @F.arrow_udf("double")
    def scored(rows: pa.Array) -> pa.Array:
        return pa.array(model.score(rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))))

    return scored(computed)
