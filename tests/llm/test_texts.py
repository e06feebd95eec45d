"""Models and column functions on texts: exact round trips, plain Python versions, and held-out accuracy."""

from __future__ import annotations

import math
import os
import random
import re
import textwrap

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skyfare.llm import context_tree, language, licenses, mixing, personal_data, quality, queries, tokens

ODD = [None, "", " ", "a  b\n\n c", "日本語" * 400, "x" * 5000, "🙂 don't", "<|endoftext|>hi<|endoftext|>", "\x00\x1c é", "the " * 3000]


def test_tokens_equal_the_library_and_decode_to_the_text(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, vocabulary = Tokenizer.from_file(path), tokens.read_vocabulary(path)
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices("ation-the rsg\n", k=4000)), "".join(rng.choices("aeinrst", k=4000))]
    packed = tokens.encode(F.col("text"), vocabulary)
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", packed.alias("ids"))
    for r in rows.withColumn("back", tokens.decode(F.col("ids"), vocabulary)).collect():
        assert memoryview(bytes(r.ids)).cast("I").tolist() == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.back == (r.text or "")


def test_personal_data_is_found_confirmed_and_redacted(spark):
    # All made up for the test.
    text = "🙂 a@b.cd, 10.0.0.1 or 999.0.0.1; 4111 1111 1111 1111, 4111 1111 1111 1112; +1 (555) 010-9999; iban DE89 3704 0044 0532 0130 00"
    df = spark.createDataFrame([(text,), (None,), ("",), ("1" * 20_000,)], "text string")
    spans = personal_data.find_spans(F.col("text"))
    found = df.select(spans.alias("s"), personal_data.redacted(F.col("text"), spans).alias("r")).collect()
    assert [text[s.start : s.end] for s in found[0].s] == ["a@b.cd", "10.0.0.1", "4111 1111 1111 1111", "+1 (555) 010-9999", "DE89 3704 0044 0532 0130 00"]
    assert found[0].r.startswith("🙂 [EMAIL], [IP] or 999.0.0.1; [CARD], 4111") and found[0].r.endswith("[IBAN]")
    assert [r.s for r in found[1:]] == [[], [], []] and found[1].r is None


def test_context_words_may_follow_personal_data(spark):
    # All made up for the test.
    text = "078-05-1120 (SSN)" + " x" * 30 + " 555-010-9999 (phone)" + " x" * 30 + " 555-010-9998"
    spans = spark.createDataFrame([(text,)], "text string").select(personal_data.find_spans(F.col("text"))).first()[0]
    assert [(s.kind, text[s.start : s.end]) for s in spans] == [("social_security", "078-05-1120"), ("local_phone", "555-010-9999")]


def test_context_tree_chances_sum_to_one():
    """For a fixed context, all 256 bytes share a chance of 1, whether seen or not."""
    rng = np.random.default_rng(0)
    context = int.from_bytes(b"abcd") << 8
    grams = np.array([context | b for b in range(256)])
    counts = rng.integers(0, 9, 256) * (rng.random(256) < 0.2)
    near = context_tree._near_nodes(pd.DataFrame({"unit": grams, "n": counts}))
    scores = context_tree._gram_scores(*context_tree._short_contexts(near))(pd.DataFrame({"unit": grams, "n": counts}))
    assert math.isclose((10 ** scores["value"]).sum(), 1, rel_tol=1e-9)


def test_scores_of_odd_texts_and_without_learning(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    found = context_tree.score_texts(docs, F.col("doc_id") % 2 == 0).orderBy("doc_id").collect()
    assert len(found) == len(ODD) and all(r.score < 0 and math.isfinite(r.base_score) for r in found)
    assert found[0].n_tokens == found[1].n_tokens == 1
    assert context_tree.score_texts(docs, F.lit(False)).where("n_known > 0").count() == 0


def test_mixture_follows_its_rates_and_repeats_exactly(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4 > 0, "big").alias("source"), F.lit("t").alias("copy_0"))
    rates = spark.createDataFrame([("big", 0.5), (None, 3.0)], "source string, rate double")
    found = mixing.mixed(docs, rates)
    counts = {r["source"]: r["count"] for r in found.groupBy("source").count().collect()}
    assert abs(counts["big"] / 15_000 - 0.5) < 0.03 and abs(counts[None] / 5_000 - 3) < 0.15
    assert found.columns == docs.columns and found.exceptAll(mixing.mixed(docs, rates)).isEmpty()


def test_licence_wordings_and_their_differences(spark):
    rows = [(1, "x\nThis file is Licensed under the Apache License, Version 2.0. Thanks"), (2, "A licence to thrill"), (3, None), (4, "Released under the MIT Licence.")]
    found = {r.doc_id: r for r in licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(found) == {1, 4} and found[4].differences == ["-license"]
    assert found[1].license == "Apache-2.0" and found[1].line == 1 and found[1].likeness == 1


def test_licences_are_found_in_long_lines(spark):
    rng = random.Random(2)
    prose = " ".join("".join(rng.choices("aeinrst", k=rng.randint(2, 9))) for _ in range(6000))
    known = [(name, line) for name, text in licenses.WORDINGS.items() for line in text.splitlines()]
    docs = spark.createDataFrame([(i, f"{prose} {line} {prose}") for i, (_, line) in enumerate(known)], "doc_id long, text string")
    found = {r.doc_id: (r.license, r.likeness) for r in licenses.scan(docs).collect()}
    assert found == {i: (name, 1) for i, (name, _) in enumerate(known)}


def test_licences_over_several_lines_and_several_in_a_line(spark):
    wordings = {name: text.splitlines() for name, text in licenses.WORDINGS.items()}
    long = [(name, line) for name, lines in wordings.items() for line in lines if len(line) > 100]
    marked = [f"code\n{mark} " + f"\n{mark} ".join(textwrap.wrap(line, 40)) + "\ncode" for _, line in long for mark in ("*", "//", "REM")]
    both = "Released under the MIT License. All rights reserved."
    docs = spark.createDataFrame(list(enumerate([*marked, both])), "doc_id long, text string")
    found = sorted((r.doc_id, r.line, r.license, r.likeness) for r in licenses.scan(docs).collect())
    expected = [(i, 1, long[i // 3][0], 1) for i in range(len(marked))]
    assert found == expected + [(len(marked), 0, "All-rights-reserved", 1), (len(marked), 0, "MIT", 1)]


def test_languages_are_told_from_the_text_and_clean_texts_stay(spark):
    english, french = "the cat and the dog are in the house", "le chat et le chien sont dans la maison"
    rows = [(i, (english, french)[i % 2], ("en", "fr")[i % 2]) for i in range(40)]
    rows += [(40, english, "fr"), (41, french, None), (42, "猫", None), (43, "12 + 30", "en"), (44, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang for r in corpus_pipeline.identify_language(spark, docs, "").collect()}
    assert found == {i: ("en", "fr")[i % 2] for i in range(42)} | {42: None}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in corpus_pipeline.identify_language(spark, unlabelled, "").collect()} == set(range(43))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_held_out_languages_and_quality(spark, data_root, tables):
    if not (data_root / tables).exists():
        pytest.skip("no such tables")
    folder = str(data_root / tables)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").where("lang is not null").distinct()
    told = queries.predicted_languages(spark, folder).where("held_out and lang_pred <> 'und'").join(docs, "doc_id")
    assert told.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality").distinct()
    scored = queries.quality_scores(spark, folder).where("held_out").join(labels, "doc_id")
    assert scored.select(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.93


def test_models_without_anything_to_learn(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert docs.select(language.predict(F.col("text"), language.learn(docs))["lang"]).first()[0] == language.UNDETERMINED
    empty = spark.createDataFrame([], "features array<double>, label int")
    assert quality.learn(empty).score(np.zeros((1, len(quality.FEATURES))))[0] == 0.5


def test_personal_data_in_very_long_texts(spark):
    numbers = "1234 " * 200_000
    mails = "a@b.co 10.2.3.4 " * 20_000
    found = spark.createDataFrame([(numbers,), (mails,)], "text string").select(
        F.size(personal_data.find_spans(F.col("text"))).alias("n"),
        F.length(personal_data.redacted(F.col("text"), personal_data.find_spans(F.col("text")))).alias("length"),
    ).collect()
    assert [r.n for r in found] == [0, 40_000]
    assert [r.length for r in found] == [1_000_000, len("[EMAIL] [IP] " * 20_000)]


def test_base_spans_equal_the_patterns_on_random_texts(spark):
    rng = random.Random(9)
    # Made-up scraps of personal data and of things that look like it.
    scraps = ["a@b.com", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "+49 30 1234567", "+1", "(", "12-3", "é", "x.y@", "\n", ".", " ", "5"]
    texts = ["".join(rng.choices(scraps, k=rng.randrange(40))) for _ in range(600)]

    def luhn(digits: str) -> bool:
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    want = [[(m.start(), m.end(), kind) for kind, (pattern, holds) in kinds.items() for m in re.finditer(pattern, t) if holds(m[0])] for t in texts]
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = {r.i: r.found for r in frame.select("i", personal_data.find_spans(F.col("text")).alias("found")).collect()}
    for i, spans in enumerate(want):
        assert sorted((s.start, s.end, s.kind) for s in found[i] if s.kind in kinds) == sorted(spans), texts[i]


def test_only_letters_tell_a_language(spark):
    labelled = spark.createDataFrame([(1, "the sea and the sky", "en"), (2, "das Meer und der Himmel", "de")], "doc_id long, text string, lang string")
    model = language.learn(labelled)
    texts = spark.createDataFrame([(t,) for t in ("½ ² 7", "", None, "das ½ Meer")], "text string")
    assert [r[0].lang for r in texts.select(language.predict(F.col("text"), model)).collect()] == ["und", "und", "und", "de"]
