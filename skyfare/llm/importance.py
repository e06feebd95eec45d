"""Draw documents that resemble a target collection, by importance resampling over hashed word runs.

The features of a text are its runs of one to three words, hashed to buckets
by their CRC-32. A text is scanned once: its words, joined by one space, feed
a running CRC, and its value after every word is kept. The CRC of any run
follows from the values before and after it, because appending ``n`` bytes
shifts the earlier value by a linear map over GF(2) that depends on ``n``
alone. No run is ever cut out or hashed by itself.

A bucket weighs more the more frequent it is in the target than in the
documents. Documents are drawn without replacement by their summed weight and
a hash-seeded Gumbel noise, so a repeated task draws the same ones.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skyfare.workspace import stored

#: Words that are hashed together, which bounds the memory of a task (one text may have more).
SCANNED_WORDS = 200_000

#: The reflected generator of CRC-32, and the run lengths in bytes that have a table of their own.
GENERATOR, TABLED = np.uint32(0xEDB88320), 64

#: Digits, small letters and everything outside ASCII belong to words; capitals become small.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


def _appended_zeros(values: np.ndarray, n: int) -> np.ndarray:
    """Each value shifted by ``n`` appended zero bytes, bit by bit."""
    for _ in range(8 * n):
        values = (values >> np.uint32(1)) ^ (GENERATOR * (values & np.uint32(1)))
    return values


def _byte_tables(images: np.ndarray) -> np.ndarray:
    """Four tables of 256 entries for the linear map that sends bit ``i`` to ``images[i]``."""
    tables = np.zeros((4, 256), np.uint32)
    for bit, image in enumerate(images):
        place = np.arange(256) >> (bit % 8) & 1 == 1
        tables[bit // 8, place] ^= image
    return tables


def _shift_tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """Tables for shifts by 0 to ``TABLED - 1`` bytes, and by ``TABLED`` bytes times each power of two."""
    images = np.uint32(1) << np.arange(32, dtype=np.uint32)
    short = []
    for _ in range(TABLED):
        short.append(_byte_tables(images))
        images = _appended_zeros(images, 1)
    long = []
    for _ in range(26):
        long.append(_byte_tables(images))
        images = _through(long[-1], images)  # the map applied twice shifts twice as far
    return np.stack(short).reshape(-1), long


def _through(tables: np.ndarray, values: np.ndarray) -> np.ndarray:
    parts = [tables[k][(values >> np.uint32(8 * k)) & np.uint32(255)] for k in range(4)]
    return parts[0] ^ parts[1] ^ parts[2] ^ parts[3]


_SHORT, _LONG = _shift_tables()


def shifted(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC values shifted by ``lengths`` bytes each."""
    at = (lengths % TABLED) * 1024
    moved = _SHORT[at + (values & 255)]
    for k in (1, 2, 3):
        moved ^= _SHORT[at + 256 * k + ((values >> np.uint32(8 * k)) & 255)]
    rest = lengths // TABLED
    for power in range(int(rest.max(initial=0)).bit_length()):
        far = np.flatnonzero(rest >> power & 1)
        moved[far] = _through(_LONG[power], moved[far])
    return moved


def run_checksums(texts: list[list[bytes]], longest: int = 3) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... ``longest`` words: the number of the text each run lies in, and its CRC-32.

    All texts form one stream; runs that would cross from one text into the next are left out.
    """
    running, ends, crc = 0, [], zlib.crc32
    for words in texts:
        for word in words:
            running = crc(word, running)
            ends.append(running)
            running = crc(b" ", running)
    after = np.array(ends, np.uint32)
    sizes = np.fromiter((len(w) for words in texts for w in words), np.int64, len(after))
    text = np.repeat(np.arange(len(texts)), [len(words) for words in texts])
    space = np.uint32(crc(b" "))
    before = np.concatenate([np.zeros(1, np.uint32), shifted(after[:-1], np.ones(max(0, len(after) - 1), np.int64)) ^ space])[: len(after)]
    reach = np.concatenate([[0], np.cumsum(sizes + 1)])
    for n in range(1, longest + 1):
        whole = np.flatnonzero(text[: len(text) - n + 1] == text[n - 1 :]) if len(text) >= n else np.empty(0, np.int64)
        yield text[whole], after[whole + n - 1] ^ shifted(before[whole], reach[whole + n] - reach[whole] - 1)


def _scanned(texts: Iterable[str | None]) -> Iterator[list[list[bytes]]]:
    """Words of texts, some texts at a time."""
    some, size = [], 0
    for text in texts:
        some.append(words_of(text))
        size += len(some[-1])
        if size >= SCANNED_WORDS:
            yield some
            some, size = [], 0
    if some:
        yield some


def bucket_counts(texts: DataFrame, longest: int = 3, buckets: int = 10_000) -> np.ndarray:
    """How many word runs of all ``texts`` (one string column) fall into each bucket; nulls and empty texts have none."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for some in _scanned(t.as_py() for t in batch.column(0)):
                for _, checksums in run_checksums(some, longest):
                    total += np.bincount(checksums % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = np.zeros(buckets, np.int64)
    for bucket, n in texts.mapInArrow(counted, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():  # at most one row a bucket
        found[bucket] = n
    return found


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the documents, rounded down."""
    size = len(documents)
    ratio = (target + 1.0) * (documents.sum() + float(size)) / ((documents + 1.0) * (target.sum() + float(size)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weighed(text: Column, gain: np.ndarray, longest: int = 3) -> Column:
    """Struct of n_words, n_features (word runs) and weight (their summed gains) of each text."""

    @F.arrow_udf("struct<n_words:bigint,n_features:bigint,weight:bigint>")
    def computed(texts: pa.Array) -> pa.Array:
        words, features, weights = [], [], []
        for some in _scanned(t.as_py() for t in texts):
            words.append(np.array([len(w) for w in some], np.int64))
            n, weight = np.zeros(len(some), np.int64), np.zeros(len(some), np.int64)
            for of, checksums in run_checksums(some, longest):
                n += np.bincount(of, minlength=len(some))
                # Sums of whole numbers far below 2**53 are exact in doubles.
                weight += np.bincount(of, gain[checksums % len(gain)], len(some)).astype(np.int64)
            features.append(n)
            weights.append(weight)
        joined = (pa.array(np.concatenate(parts) if parts else np.empty(0, np.int64)) for parts in (words, features, weights))
        return pa.StructArray.from_arrays(list(joined), ["n_words", "n_features", "weight"])

    return computed(text)


def _noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, from a hash of the id."""
    whole = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((whole.cast("double") + 0.5) / 4294967296.0)))


def resampled(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) of every row of ``docs`` (doc_id, text).

    ``percent`` of the documents with at least ``least_words`` words are drawn,
    those of the highest scores; rank counts them from 1, ties by the smaller
    doc_id, and is null for the others. ``target`` has a column text. Null and
    empty texts have no features and weight 0. Other columns are ignored; rows
    with the same id are scored each by its text. An empty target or no
    documents are fine.
    """
    docs = docs.select("doc_id", "text")
    gain = gains(bucket_counts(docs.select("text")), bucket_counts(target.select("text")))
    scores = docs.select("doc_id", weighed(F.col("text"), gain).alias("found")).select("doc_id", "found.*")
    scores = stored(scores.withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed)), "importance")
    eligible = scores.where(F.col("n_words") >= least_words)
    drawn = eligible.count() * percent // 100

    # Ranks without one big sort task: rows are dealt to parts by score, counted, and numbered within their part.
    order = [F.desc("score"), F.asc("doc_id")]
    parts = stored(eligible.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "importance-order")
    sizes = parts.groupBy("part").agg(F.count("*").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one small row a part
    starts = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order)) + F.col("start")
    ranked = parts.join(starts, "part").withColumn("rank", place).drop("part", "start")
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
        scores.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("bigint"))
    )
