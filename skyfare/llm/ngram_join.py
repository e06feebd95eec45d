"""Near-duplicate documents by an exact n-gram Jaccard join over prefix trees.

Three steps, each a Spark job over the whole table:

1. Blocking. Sets that are similar enough share a key (:func:`blocking_keys`);
   sets sharing one are linked, and the connected groups of these links hold
   the pairs to compare.
2. Join. The distinct sets of a group are put in one global order (most
   shared shingles first) and stored in a prefix tree. The tree is walked
   once for all probing sets together: their overlap with a path is counted
   once for every set below it, and a subtree is left as soon as its
   remaining length cannot reach the required overlap for any of them.
   Large groups are cut into blocks, and every pair of blocks is joined.
3. Classes. Links found by the join give the connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfare.llm.shingles import mix, shingle_sets
from skyfare.operators.graph import connected_components
from skyfare.workspace import stored

#: Sets and shingles that one side of a block holds at most (one set may be larger).
BLOCK_SETS = 3000
BLOCK_SHINGLES = 3_000_000

#: From this similarity on, parts of a set are keyed and no pair can be missed. Below, parts would be too small to
#: tell texts apart, and keys are groups of least hashes: BANDS groups of BAND_ROWS.
LEAST_PARTS_PERCENT = 88
BANDS, BAND_ROWS = 32, 5

SET_KEYS = "struct<n_shingles:bigint,set_id:bigint,keys:array<bigint>>"


@cache
def _size_classes(percent: int) -> list[int]:
    """Lower bounds of set-size classes; similar sets lie in one class or in neighbouring ones."""
    ratio = max(1.3, 101 / percent)
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(max(bounds[-1] + 1, int(bounds[-1] * ratio)))
    return bounds


@cache
def _parts(size_class: int, percent: int) -> tuple[int, np.ndarray]:
    """(differences allowed, bounds of the parts in the hash range) of a size class; there are a few spare parts."""
    largest = _size_classes(percent)[size_class + 1] - 1
    differences = (100 - percent) * 2 * largest // (100 + percent)
    spare = 2 + differences // 20
    n = differences + 1 + spare
    return differences, np.array([(i << 64) // n for i in range(1, n)], np.uint64)


def _part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the parts of a set.

    Similar sets differ in few shingles. With the hash range cut into more
    parts than that, some part holds the same shingles in both. Parts with few
    shingles say little, and unrelated sets share those with none. So a set
    gives the keys only of parts with over two shingles if these outnumber the
    differences, else of those with over one, or with any, and of all parts
    as a last resort. Of two similar sets the one that gives fewer keys still
    has a part that is the same in both, and the other gives that one too.
    """
    n, classes = len(shingles), _size_classes(percent)
    found = []
    size_class = int(np.searchsorted(classes, n, side="right")) - 1
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles + np.uint64(1)), dtype=np.uint64)])
    while n and percent * classes[size_class] <= 100 * n:
        differences, bounds = _parts(size_class, percent)
        if differences:
            cuts = np.concatenate([[0], np.searchsorted(shingles, bounds), [n]])
            held = np.diff(cuts)
            keys = mix(sums[cuts[1:]] - sums[cuts[:-1]] + np.arange(len(held), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            keys = mix(keys + held.astype(np.uint64) + np.uint64(size_class << 32))
            least = next((n for n in (2, 1, 0) if (held > n).sum() > differences), -1)
            found.append(keys[held > least])
        size_class += 1
    return np.concatenate(found) if found else np.empty(0, np.uint64)


_FACTORS = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64))[:, None]


def _least_hash_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys of groups of least hashes: each group is equal in two sets with a chance of their Jaccard to the power BAND_ROWS."""
    least = np.full(len(_FACTORS), 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 4096):
        np.minimum(least, mix(shingles[at : at + 4096] ^ _FACTORS).min(axis=1), out=least)
    rows = least.reshape(BANDS, BAND_ROWS) * _FACTORS[:BAND_ROWS, 0]
    return mix(rows.sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def blocking_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a sorted set, of which two sets with a Jaccard of ``percent`` % or more share at least one.

    From :data:`LEAST_PARTS_PERCENT` on that is certain. Below, a pair at the
    threshold itself is missed with a chance of (1 - J^5)^32: one in 300,000
    at 80 %, and fewer the more alike the sets are.
    """
    if percent >= LEAST_PARTS_PERCENT:
        return _part_keys(shingles, percent)
    return _least_hash_keys(shingles) if len(shingles) else shingles


def _utf8(texts: pa.Array) -> Iterator[bytes | None]:
    return (t.as_py() for t in texts.cast(pa.binary()))


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    joined = np.concatenate([*values, np.empty(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(offsets, pa.array(joined))


def _set_id(shingles: np.ndarray) -> int | None:
    """An id equal for equal sets; None for the empty set."""
    if not len(shingles):
        return None
    return int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def shingle_keys(text: Column, words: int, percent: int) -> Column:
    """Size of each text's shingle set, an id equal for equal sets (null for empty ones), and its blocking keys."""

    @F.arrow_udf(SET_KEYS)
    def described(texts: pa.Array) -> pa.Array:
        sizes, ids, keys = [], [], []
        for s in shingle_sets(_utf8(texts), words):
            sizes.append(len(s))
            ids.append(_set_id(s))
            keys.append(blocking_keys(s, percent))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), _lists(keys)], ["n_shingles", "set_id", "keys"]
        )

    return described(text)


def set_ids(text: Column, words: int) -> Column:
    """The id of each text's shingle set, as in :func:`shingle_keys`."""

    @F.arrow_udf("bigint")
    def identified(texts: pa.Array) -> pa.Array:
        return pa.array(map(_set_id, shingle_sets(_utf8(texts), words)), pa.int64())

    # So marked, it runs once even where a join uses its result.
    return identified.asNondeterministic()(text)


def shingle_hashes(text: Column, words: int) -> Column:
    """Struct of the id of each text's shingle set and its sorted distinct shingle hashes."""

    @F.arrow_udf("struct<own:bigint,shingles:array<bigint>>")
    def hashed(texts: pa.Array) -> pa.Array:
        sets = list(shingle_sets(_utf8(texts), words))
        return pa.StructArray.from_arrays([pa.array(map(_set_id, sets), pa.int64()), _lists(sets)], ["own", "shingles"])

    # So marked, it runs once even where a filter uses its result.
    return hashed.asNondeterministic()(text)


def tree_join(stored_sets: list[np.ndarray], probes: list[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """(index of a stored set, indices of the probes with a Jaccard of ``percent`` % or more), by one tree walk."""
    if not stored_sets or not probes:
        return
    values, ids, counts = np.unique(np.concatenate([*stored_sets, *probes]), return_inverse=True, return_counts=True)
    order = np.empty(len(values), np.int64)
    order[np.argsort(-counts, kind="stable")] = np.arange(len(values))
    ids = order[ids]
    lengths = np.array([len(s) for s in stored_sets])
    cuts = np.concatenate([[0], np.cumsum(lengths)])
    paths = [np.sort(ids[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
    by_path = sorted(range(len(paths)), key=lambda i: paths[i].astype(">u8").tobytes())
    shared = [0] + [_common(paths[a], paths[b]) for a, b in zip(by_path[:-1], by_path[1:])]
    shared, lengths = np.array(shared), lengths[by_path]

    sizes = np.array([len(p) for p in probes])
    probe_ids, probe_of = ids[cuts[-1] :], np.repeat(np.arange(len(probes)), sizes)
    grouped = np.argsort(probe_ids, kind="stable")
    holders = probe_of[grouped]
    first_holder = np.searchsorted(probe_ids[grouped], np.arange(len(values) + 1))

    # A node is a run of sorted paths, lo to hi, that agree on their first `depth` shingles.
    nodes = [(0, len(paths), 0, np.zeros(len(probes), np.int64))]
    while nodes:
        lo, hi, depth, overlap = nodes.pop()
        agree = int(shared[lo + 1 : hi].min()) if hi - lo > 1 else int(lengths[lo])
        step = paths[by_path[lo]][depth:agree]
        if len(step):
            found = _ranges(holders, first_holder[step], first_holder[step + 1])
            overlap = overlap + np.bincount(found, minlength=len(probes))
        longest = int(lengths[lo:hi].max())
        possible = (100 + percent) * (overlap + longest - agree) >= percent * (longest + sizes)
        if not possible.any():
            continue
        if hi - lo == 1:
            yield by_path[lo], np.flatnonzero(possible)
            continue
        starts = [lo, *(np.flatnonzero(shared[lo + 1 : hi] == agree) + lo + 1), hi]
        nodes += [(int(a), int(b), agree, overlap) for a, b in zip(starts[:-1], starts[1:])]


def _common(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    differ = a[:n] != b[:n]
    return int(differ.argmax()) if differ.any() else n


def _ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """values[a:b] of every range, joined."""
    n = ends - starts
    offsets = np.repeat(starts - np.concatenate([[0], np.cumsum(n)[:-1]]), n)
    return values[offsets + np.arange(n.sum())]


def _link_block(percent: int):
    def linked(block: pd.DataFrame) -> pd.DataFrame:
        """One pair of blocks: per set its links, and a set that it is connected with through them."""
        block = block.reset_index(drop=True)
        sets = [np.asarray(s).view(np.uint64) for s in block["shingles"]]
        one, other = (np.flatnonzero(block["side"].isin(kept)) for kept in ((0, 1), (0, 2)))
        nodes, copies = block["set_id"].to_numpy(), block["copies"].to_numpy()
        hub, links = np.arange(len(block)), np.zeros(len(block), np.int64)
        within = bool((block["side"] == 0).all())
        for i, found in tree_join([sets[i] for i in one], [sets[i] for i in other], percent):
            i, found = one[i], other[found]
            found = found[found != i]
            links[i] += copies[found].sum()
            if not within:
                links[found] += copies[i]
            joined = np.unique(np.append(hub[found], hub[i]))
            if len(joined) > 1:
                hub[np.isin(hub, joined)] = joined[0]
        return pd.DataFrame({"set_id": nodes, "hub": nodes[hub], "links": links})

    return linked


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id, n_links, set_id), one row per row of ``docs``.

    Two documents link when the Jaccard similarity of their sets of distinct
    ``words``-word shingles is ``percent`` % or more; ``component_id`` is the
    smallest id reachable over links, ``n_links`` the number of documents
    linked directly. Words are runs of bytes other than white space, with A-Z
    as a-z. A text with fewer words is one shingle; a null text or one
    without words has the empty set, links with nothing, keeps its own id and
    has a null ``set_id``. Equal sets share their ``set_id``. Rows with equal
    ids are separate documents; null ids are never chosen as a component's id
    unless it has no other.
    """
    described = docs.select(F.col(id_column).alias("id"), shingle_keys(F.col(text_column), words, percent).alias("s"))
    base = stored(described.select("id", "s.*"), "shingle-sets")
    sets = stored(
        base.where("set_id is not null")
        .groupBy("set_id")
        .agg(F.min("id").alias("low_id"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys")),
        "distinct-sets",
    )
    keyed = sets.select(F.explode("keys").alias("key"), "set_id")
    hubs = keyed.groupBy("key").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("far")).where("hub <> far")
    near = keyed.join(hubs, "key").where("set_id <> hub").select(F.col("set_id").alias("src"), F.col("hub").alias("dst"))
    groups = connected_components(near.distinct()).withColumnRenamed("node", "set_id")

    links = stored(_join_groups(docs, id_column, text_column, sets, groups, words, percent), "set-links")
    classes = connected_components(links.where("set_id <> hub").select(F.col("set_id").alias("src"), F.col("hub").alias("dst")))
    counted = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    linked = (
        sets.select("set_id", "low_id", "copies")
        .join(classes.withColumnRenamed("node", "set_id"), "set_id", "left")
        .join(counted, "set_id", "left")
        .where("copies > 1 or component is not null")
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    lowest = linked.groupBy("component").agg(F.min("low_id").alias("component_id"))
    found = linked.join(lowest, "component").select(
        "set_id", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return base.drop("keys").join(found, "set_id", "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.when(F.col("n_links").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "set_id",
    )


def one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row left of each group of near duplicates: that of the smallest id.

    Rows without words are no duplicates of each other, but rows equal in id
    and text are.
    """
    found = near_duplicates(docs, id_column, text_column, words, percent)
    # Texts with the component's own id; another text may have the same id but not the same set.
    kept = found.where(F.col(id_column).eqNullSafe(F.col("component_id"))).select(F.col(id_column).alias("kept_id"), F.col("set_id").alias("kept_set"))
    kept = kept.distinct()
    marked = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_column).alias("own_id"), set_ids(F.col(text_column), words).alias("own_set"))
    same = marked["own_id"].eqNullSafe(kept["kept_id"]) & marked["own_set"].eqNullSafe(kept["kept_set"])
    return marked.join(kept, same, "left_semi").dropDuplicates(["own_id", "own_set"]).select("row.*")


def _join_groups(docs: DataFrame, id_column: str, text_column: str, sets: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """(set_id, hub, links) from every pair of blocks of every group."""
    members = sets.select("set_id", "low_id", "copies", "n_shingles").join(groups, "set_id")
    blocks = members.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")
    )
    members = members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks"))
    texts = docs.select(F.col(id_column).alias("low_id"), F.col(text_column).alias("text"))
    hashed = (
        texts.join(members, texts["low_id"].eqNullSafe(members["low_id"]))
        .select("set_id", "copies", "component", "blocks", "block", shingle_hashes(F.col("text"), words).alias("hashed"))
        .select("set_id", "copies", "component", "blocks", "block", "hashed.*")
        .where("own = set_id")  # another text may have the same id
        .dropDuplicates(["set_id"])
    )
    pairs = hashed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component",
        F.least("block", "other").alias("one_block"),
        F.greatest("block", "other").alias("other_block"),
        F.when(F.col("block") == F.col("other"), 0).when(F.col("block") < F.col("other"), 1).otherwise(2).alias("side"),
        "set_id", "copies", "shingles",
    )
    return pairs.groupBy("component", "one_block", "other_block").applyInPandas(
        _link_block(percent), "set_id bigint, hub bigint, links bigint"
    )
