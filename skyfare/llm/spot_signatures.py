"""Document fingerprints from chains of content words that follow common words.

Common words (anchors) spread evenly over running text but are rare in
menus and tables, so the content words after them mark a text well. The
chains of a text form its signature set. Everything is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Frequent function words of English, German, French and Spanish.
ANCHORS = """
the of and to in a is that it for was on are as with be at by this have from or had not but what all were when
der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie
de la le et les des en un du une que est pour qui dans par sur au plus pas avec son ce il
el los las del se por con una su para al lo como más o pero sus
""".split()
#: Content words in a chain.
CHAIN_WORDS = 2
#: A stretch of at least so many characters without an anchor gives its single words as signatures.
LONG_STRETCH = 80
#: Most id ranges into which :func:`with_next` cuts a table.
RANGES = 1000


def _any_of(words: list[str]) -> str:
    """A pattern for any of the words, sorted by first letter so that most texts are told apart by one character."""
    by_letter: dict[str, list[str]] = {}
    for word in dict.fromkeys(words):
        by_letter.setdefault(word[0], []).append(word[1:])
    return "|".join(f"{letter}(?:{'|'.join(rest)})" for letter, rest in by_letter.items())


def signatures(text: Column) -> Column:
    """The sorted distinct signatures of a text as hashes; empty for a text without words or a null one.

    Words are runs of letters and digits in lower case. Anchors cut the text
    into stretches of content words; the first words of each stretch after an
    anchor are its chain. Lists and tables, which have long stretches, and
    texts without any chain count by their single words.
    """
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")
    words = F.concat(F.lit(" "), F.trim(plain), F.lit(" "))
    marked = F.regexp_replace(words, rf"(?<= )(?:{_any_of(ANCHORS)}) ", "\n")
    single = lambda some: F.filter(F.split(some, "[ \n]"), lambda w: w != "")

    def marks(stretches: Column) -> Column:
        chains = F.transform(F.slice(stretches, 2, F.size(stretches)), lambda s: F.substring_index(s, " ", CHAIN_WORDS))
        chains = F.filter(chains, lambda c: c != "")
        long = F.filter(stretches, lambda s: F.length(s) >= LONG_STRETCH)
        return F.concat(chains, F.when(F.size(long) > 0, single(F.array_join(long, " "))).otherwise(F.array().cast("array<string>")))

    found = F.transform(F.array(F.split(marked, "\n")), marks)[0]
    found = F.transform(F.array(found), lambda m: F.when(F.size(m) == 0, single(words)).otherwise(m))[0]
    return F.array_sort(F.array_distinct(F.transform(found, lambda m: F.xxhash64(m))))


def fingerprint(marks: Column) -> Column:
    """Signatures as text: their number, then each as 16 hexadecimal digits."""
    return F.concat(F.size(marks).cast("string"), F.lit(":"), F.array_join(F.transform(marks, lambda m: F.lpad(F.hex(m), 16, "0")), ""))


def likeness(one: Column, other: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets, 0 if it is under ``least``; two empty sets are equal.

    Sets whose sizes alone keep them under ``least`` are not compared.
    """
    a, b = F.size(one), F.size(other)
    shared = F.size(F.array_intersect(one, other))
    value = shared / (a + b - shared)
    return (
        F.when((a == 0) & (b == 0), 1.0)
        .when(F.least(a, b) < F.greatest(a, b) * F.lit(least), 0.0)
        .otherwise(F.transform(F.array(value), lambda v: F.when(v < least, 0.0).otherwise(v))[0])
    )


def with_next(docs: DataFrame, computed: Callable[[Column], Column]) -> DataFrame:
    """Rows of ``docs`` (doc_id, text) with ``marks`` = computed(text), and text and marks of the next row.

    Next is the one with the next smaller doc_id; the last is followed by the
    first. Rows with equal ids follow each other by a hash of their text, and
    null ids come last. The table is cut into ranges of ids of about equal
    size; the first row of each range is also handed to the range above it,
    so texts are shuffled once.
    """
    spark = docs.sparkSession
    ranges = min(RANGES, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = docs.select(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 100 * ranges)).first()[0]
    cuts = sorted(set(cuts or []))
    bounds = F.array(*map(F.lit, cuts)) if cuts else F.array().cast("array<bigint>")
    placed = docs.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("tie")
    ).withColumn("range", F.when(F.col("doc_id").isNull(), -1).otherwise(F.size(F.filter(bounds, lambda b: b <= F.col("doc_id")))))

    # One row per range, so at most RANGES of them.
    firsts = placed.groupBy("range").agg(F.max(F.struct("doc_id", "tie")).alias("first")).orderBy(F.desc("range")).collect()
    above = [r["range"] for r in firsts[-1:] + firsts[:-1]]
    edges = spark.createDataFrame(
        [(r["range"], r["first"]["doc_id"], r["first"]["tie"], up) for r, up in zip(firsts, above)],
        "edge_range int, edge_id bigint, edge_tie bigint, above int",
    )
    is_first = (F.col("range") == F.col("edge_range")) & F.col("doc_id").eqNullSafe(F.col("edge_id")) & (F.col("tie") == F.col("edge_tie"))
    dealt = (
        placed.join(F.broadcast(edges), is_first, "left")
        .withColumn("to", F.explode(F.when(F.col("above").isNull(), F.array(F.struct("range", F.lit(0).alias("guest")))).otherwise(
            F.array(F.struct("range", F.lit(0).alias("guest")), F.struct(F.col("above").alias("range"), F.lit(1).alias("guest"))))))
        .select("doc_id", "text", "tie", "to.range", "to.guest")
        .repartition("range")
        .withColumn("marks", computed(F.col("text")))
    )
    in_turn = Window.partitionBy("range").orderBy("guest", F.desc_nulls_last("doc_id"), F.desc("tie"))
    return (
        dealt.withColumn("next_text", F.lead("text").over(in_turn))
        .withColumn("next_marks", F.lead("marks").over(in_turn))
        .where("guest = 0")
        .select("doc_id", "text", "marks", "next_text", "next_marks")
    )


def with_edited(docs: DataFrame) -> DataFrame:
    """Rows of :func:`with_next` with ``edited``: the text's last third replaced by as much of the next text's start."""
    third = F.floor(F.length("text") / 3).cast("int")
    head = F.substr(F.col("text"), F.lit(1), F.length("text") - third)
    return with_next(docs, signatures).withColumn("edited", F.concat(head, F.substr(F.col("next_text"), F.lit(1), third)))
