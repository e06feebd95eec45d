"""Each operator applied to its whole table: functions of (spark, folder of Parquet tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.llm import (
    context_tree,
    hard_negatives,
    importance,
    language,
    licenses,
    mixing,
    ngram_join,
    personal_data,
    quality,
    sharding,
    spot_signatures,
    tokens,
    vector_topk,
)
from skyfare.sources.tables import read_table
from skyfare.workspace import stored


def _remainder(parts: int) -> Column:
    """Fold of a document: CRC-32 of its id's text modulo ``parts``; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(0))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 90 % of their 3-word shingles or more."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return ngram_join.near_duplicates(docs, words=3, percent=90).drop("set_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document, and its likeness to an edited copy and to the next document."""
    docs = spot_signatures.with_edited(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    docs = docs.withColumn("edited_marks", spot_signatures.signatures(F.col("edited")))
    return docs.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        spot_signatures.fingerprint(F.col("marks")).alias("fingerprint"),
        spot_signatures.fingerprint(F.col("edited_marks")).alias("edited_fingerprint"),
        spot_signatures.likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
        spot_signatures.likeness(F.col("marks"), F.col("next_marks")).alias("near_next"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents with large sources thinned and small ones repeated, in random order."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mixed(docs, mixing.repetition_rates(docs))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", personal_data.find_spans(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return docs.select(
        "doc_id",
        *(count(kind) for kind in personal_data.BASE_KINDS),
        F.sha2(personal_data.listed(base), 256).alias("base_sha256"),
        personal_data.listed(F.col("found")).alias("spans"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of each document and their decoded text, as digests; the vocabulary lies in ``$TOKENIZER_DIR``."""
    vocabulary = tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", tokens.encode(F.col("text"), vocabulary).alias("ids"))
    return docs.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(tokens.decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document; those of fold 1 of 3 are held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.learn(docs.where(_remainder(3) != 1))
    found = docs.select("doc_id", language.predict(F.col("text"), model).alias("found"))
    return found.select("doc_id", (_remainder(3) == 1).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is of good quality; those of fold 1 of 3 are held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", quality.features(F.col("text")).alias("features"))
    docs = stored(docs, "text-features")
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(F.min("quality").alias("label"), F.max("quality").alias("most"))
    agreed = labels.where("label = most").select("doc_id", "label")
    model = quality.learn(docs.where(_remainder(3) != 1).join(agreed, "doc_id"))
    scored = docs.select("doc_id", (_remainder(3) == 1).alias("held_out"), quality.score(F.col("features"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document; those of fold 0 to 4 without 1 are learned."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return context_tree.score_texts(docs, _remainder(5) != 1)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector_topk.scaled(F.col("embedding")).alias("vector"))
    return vector_topk.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements in the documents."""
    return licenses.scan(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def hard_negative_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector and its five nearest ones with the same label.

    Every seventh label is moved to the next class, as mislabelled rows would be.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", label.cast("bigint").alias("label"), vector_topk.scaled(F.col("embedding")).alias("vector")
    )
    return hard_negatives.mine(vectors, vectors.where("vec_id % 100 = 0"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in random order over 24 shards whose row counts are at most one apart."""
    placed = sharding.shuffled(read_table(spark, data_dir, "documents").select("doc_id", "text"), 24)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn by how much their word runs resemble the benchmark texts."""
    scored = importance.resampled(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return scored.select("doc_id", "n_features", "weight", "score", "rank")
