"""Language identification: known words first, ever shorter character n-grams for the others.

The model is learned from a bounded sample of labelled texts, so it stays
small enough to send to every task, and predicts on all texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Longest character n-gram that stands in for an unseen word.
LONGEST_GRAM = 5
#: Words whose scores a task remembers.
REMEMBERED_WORDS = 150_000

#: Runs of letters, and of signs such as fractions and raised digits, which are rare and sorted out word by word.
_WORDS = re.compile(r"[^\W\d_]+")


@dataclass
class LanguageModel:
    """Log frequencies per language (one column each) of words, and of n-grams by their length."""

    languages: list[str]
    words: dict[str, tuple[float, ...]]
    grams: dict[str, tuple[float, ...]]

    def word_score(self, word: str) -> tuple[float, ...]:
        """Log frequencies of a known word, else the mean over its longest n-grams of which any is known."""
        if known := self.words.get(word):
            return known
        padded = f"<{word}>"
        for n in range(LONGEST_GRAM, 0, -1):
            grams = [self.grams.get(padded[i : i + n]) for i in range(len(padded) - n + 1)]
            if found := [g for g in grams if g]:
                return tuple(sum(x) / len(found) for x in zip(*found))
        return (0.0,) * len(self.languages)


def _frequencies(counts: DataFrame, languages: list[str]) -> dict[str, tuple[float, ...]]:
    """Log frequency per language of each unit of ``counts`` (unit, lang, n), with half a count added."""
    rows = counts.toArrow()
    units = rows["unit"].combine_chunks().dictionary_encode()
    table = np.full((len(units.dictionary), len(languages)), 0.5)
    table[units.indices.to_numpy(), pc.index_in(rows["lang"], pa.array(languages)).to_numpy()] += rows["n"].to_numpy()
    logs, names = np.log(table / table.sum(axis=0)), units.dictionary.to_pylist()
    found: dict[str, tuple[float, ...]] = {}
    for at in range(0, len(names), 10_000):  # in steps, which spares a second copy of all numbers
        found.update(zip(names[at : at + 10_000], map(tuple, logs[at : at + 10_000].tolist())))
    return found


def learn(labelled: DataFrame, texts_per_language: int = 2000) -> LanguageModel:
    """Fit on about ``texts_per_language`` whole texts of each language of ``labelled`` (doc_id, text, lang).

    Texts are chosen by a hash of their id; rows without text or language are
    passed over. The model keeps all words and n-grams of the chosen texts.
    """
    labelled = labelled.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, {})
    share = F.element_at(F.create_map(*(F.lit(x) for k in languages for x in (k, texts_per_language / sizes[k]))), F.col("lang"))
    point = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    words = (
        labelled.where(point < share)
        .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("unit"))
        .groupBy("lang", "unit")
        .agg(F.count("*").alias("n"))
        .checkpoint()
    )
    padded = F.concat(F.lit("<"), F.col("unit"), F.lit(">"))
    places = lambda n: F.sequence(F.lit(1), F.length(padded) - n + 1)
    pieces = lambda n: F.when(F.length(padded) >= n, F.transform(places(n), lambda i: F.substr(padded, i, F.lit(n)))).otherwise(F.array().cast("array<string>"))
    grams = (
        words.select("lang", "n", F.explode(F.flatten(F.array(*map(pieces, range(1, LONGEST_GRAM + 1))))).alias("unit"))
        .groupBy("lang", "unit")
        .agg(F.sum("n").alias("n"))
        .checkpoint()
    )
    return LanguageModel(languages, _frequencies(words, languages), _frequencies(grams, languages))


class _Scores(dict):
    """Row in a growing table of scores by word, computed when first asked for; row 0 is for words without letters."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.clear()

    def __reduce__(self):
        return _Scores, (self.model,)

    def clear(self) -> None:
        super().clear()
        self[""] = 0
        self.table = np.zeros((1024, len(self.model.languages)))

    def __missing__(self, word: str) -> int:
        letters = [word] if word.isalpha() else "".join(c if c.isalpha() else " " for c in word).split()
        row = len(self) if letters else 0
        while row >= len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        if letters:
            self.table[row] = np.sum([self.model.word_score(w) for w in letters], axis=0)
        self[word] = row
        return row

    def of(self, text: str) -> np.ndarray | None:
        """Summed log frequencies per language; None for a text without letters."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        words = _WORDS.findall(text.lower())
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return self.table[rows].sum(axis=0) if rows.any() else None


def predict(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang``, the likeliest learned language, and ``score``, its chance among them.

    A null text, one without letters, or any text under a model that has
    learned no language is undetermined, with score 0. The first of equally
    likely languages wins.
    """
    scores_of = _Scores(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predicted(texts: pa.Array) -> pa.Array:
        languages, found, chances = scores_of.model.languages, [], []
        for t in texts:
            scores = scores_of.of(t.as_py() or "")
            if scores is not None and languages:
                chance = np.exp(scores - scores.max())
                found.append(languages[int(chance.argmax())])
                chances.append(float(chance.max() / chance.sum()))
            else:
                found.append(UNDETERMINED)
                chances.append(0.0)
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(chances, pa.float64())], ["lang", "score"])

    # So marked, it runs once even where a filter uses its result.
    return predicted.asNondeterministic()(text)
