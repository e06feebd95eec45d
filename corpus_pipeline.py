"""A text collection made ready for training, in five stages.

Each stage takes (spark, docs, folder of tables) and returns the documents it
keeps with their columns, but for the last, which returns token ids. Every
stage works on what the one before it has written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.llm import language, mixing, ngram_join, personal_data, tokens
from skyfare.sources.tables import read_table
from skyfare.workspace import stored

#: Chance from which a language told from the text counts more than the stated one.
SURE = 0.9


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters; give the others the language told from the text, where that is sure.

    Where it is not, or where no text states a language to learn from, the stated one stays, if any.
    """
    model = language.learn(docs)
    row = F.struct(*docs.columns).alias("row")
    told = docs.where(F.col("text").rlike(r"\p{L}")).select(row, language.predict(F.col("text"), model).alias("told"))
    lang = F.when(F.col("told.score") >= SURE, F.col("told.lang")).otherwise(F.col("row.lang")).alias("lang")
    return told.select(*(lang if c == "lang" else F.col(f"row.{c}") for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its 5-word shingles."""
    return ngram_join.one_of_each(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in texts by its kind, and keep the stated length right."""
    found = docs.withColumn("text", personal_data.redacted(F.col("text"), personal_data.find_spans(F.col("text"))))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights, in random order."""
    return mixing.mixed(docs, mixing.repetition_rates(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers; the vocabulary lies in ``$TOKENIZER_DIR``."""
    vocabulary = tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = docs.select("doc_id", "lang", "source", tokens.encode(F.col("text"), vocabulary).alias("token_ids"))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixture", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the documents table, each written before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
