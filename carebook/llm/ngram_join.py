"""Near-duplicate documents by an exact Jaccard join over word shingles.

A document's set holds its distinct runs of five words. Two documents link when
their sets overlap by 80 % or more of their union; linked documents form groups.

Candidates come from partition signatures. Sets of similar size share a level.
At a level the domain of shingles is dealt into parts and each part into
subparts. Similar sets differ in few shingles, so at least one part has two
subparts that are equal in both sets; every pair of subparts with two or more
shingles therefore gives one signature. Small sets are dealt several times and
sets of over 500 shingles sign 48 parts only; the chance that a pair at exactly
80 % shares no signature stays below one in a million, and falls fast above it.

Documents with equal sets are one node from the start. Each node is first compared
with the smallest nodes of its signatures, which joins most groups of near copies.
Nodes that share signatures but are still in different groups are then compared
by their rarest shingles: two linked sets always share one of these, while edits
that only one copy has lead nowhere. First the node with the fewest edits of
its own meets the others of each shingle, then all pairs still in different groups
meet. So large groups never give all their pairs, and no link between groups is lost.

Letters A-Z are lower-cased; words are runs of characters other than space and
tab to carriage return. A text of one to four words has one shingle, itself. Null and empty
texts have none, link with nothing and keep their own id. Repeated rows group together.
Ids may be missing or stand for several texts: rows are told apart by id and text hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carebook.llm.fingerprints import mix, slice_hashes
from carebook.llm.shared import read, written

SHINGLE_WORDS = 5
LINK_PERCENT = 80
SIGNED_PARTS = 48
COUNTERS = 1 << 17
FIRST_PASS_SHARED = 6   # pairs that share fewer wait for the second pass
SEEN_NODES = 500_000
# largest set size of a level: (times dealt, parts, subparts in each)
SMALL_LEVELS = {8: (6, 1, 3), 16: (4, 1, 5), 32: (3, 2, 5), 64: (2, 3, 6), 128: (2, 10, 4)}

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_PLACES = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    inside = np.concatenate(([False], ~_SPACE[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    words = slice_hashes(data, edges[::2], edges[1::2])
    length = min(len(words), SHINGLE_WORDS)
    if not length:
        return np.empty(0, np.uint64)
    sums = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        sums += words[i:i + len(sums)] * _PLACES[i]
    return np.unique(mix(sums))


def node_of(hashes: np.ndarray) -> int:
    """One id for all documents with the same set."""
    return int(np.sum(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64).astype(np.int64))


@lru_cache(maxsize=64)
def level_plan(top: int) -> tuple[int, int, int, np.ndarray, np.ndarray]:
    times, parts, subparts = SMALL_LEVELS.get(top, (1, top // 9 + 1, 3))
    a, b = np.array(list(combinations(range(subparts), 2))).T
    return times, parts, subparts, a, b


def signatures(hashes: np.ndarray) -> np.ndarray:
    """Signatures of one set, at its own level and, if a larger partner may be there, at the next."""
    n, out = len(hashes), []
    own = 1 << max(0, n - 1).bit_length()
    for top in {own, 1 << max(0, n * 100 // LINK_PERCENT - 1).bit_length()}:
        if top < 8:   # so small sets link only if they are equal
            continue
        times, parts, subparts, a, b = level_plan(top)
        for time in range(times):
            place = mix(hashes + np.uint64(top * 8 + time))
            cell = (place % np.uint64(parts)).astype(np.int64) * subparts + ((place >> np.uint64(40)) % np.uint64(subparts)).astype(np.int64)
            signed = min(parts, SIGNED_PARTS)
            order = np.argsort(cell, kind="stable")
            ends = np.searchsorted(cell[order], np.arange(signed * subparts + 1))
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(place[order], dtype=np.uint64)))[ends]
            values, sizes = np.diff(sums).reshape(signed, subparts), np.diff(ends).reshape(signed, subparts)
            label = np.arange(signed * len(a), dtype=np.uint64).reshape(signed, len(a)) + np.uint64((top * 8 + time) << 20)
            out.append(mix(values[:, a] + values[:, b] + mix(label))[sizes[:, a] + sizes[:, b] >= 2])
    return np.concatenate(out).astype(np.int64) if out else np.empty(0, np.int64)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [shingles(t.as_py()) for t in batch.column("text")]
        yield pa.record_batch([batch.column("doc_id"), batch.column("text_key"), pa.array([len(h) for h in found], pa.int64()),
                               pa.array([node_of(h) for h in found], pa.int64())], names=["doc_id", "text_key", "n_shingles", "node"])


def _signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen: set[int] = set()   # copies in the same task need no second set of signatures
    for batch in batches:
        nodes, found = [], []
        for text in batch["text"]:
            hashes = shingles(text)
            node = node_of(hashes)
            if len(hashes) and node not in seen:
                if len(seen) >= SEEN_NODES:
                    seen.clear()
                seen.add(node)
                nodes.append(node)
                found.append(signatures(hashes))
        if found:
            yield pd.DataFrame({"signature": np.concatenate(found), "node": np.repeat(np.array(nodes, np.int64), [len(f) for f in found])})


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of signatures that several nodes have, each with the signature's smallest node (``first``).

    Rows arrive sorted by signature and node. The last row of a batch waits for the next one.
    """
    def rows(s, n, first):
        return pa.record_batch([pa.array(s), pa.array(n), pa.array(first)], names=["signature", "node", "first"])

    none = np.empty(0, np.int64)
    last_s, last_n, first = none, none, none   # of the last row; ``first`` is empty until that row has been given out
    for batch in batches:
        if not batch.num_rows:
            continue
        s = np.concatenate((last_s, batch.column(0).to_numpy()))
        n = np.concatenate((last_n, batch.column(1).to_numpy()))
        begins = np.concatenate(([True], s[1:] != s[:-1]))
        start = np.flatnonzero(begins)
        own = n[start][np.cumsum(begins) - 1]
        if len(first):
            own[:start[1] if len(start) > 1 else len(s)] = first[0]
        fresh = np.concatenate(([not len(first)], begins[1:] | (n[1:] != n[:-1])))   # repeats give nothing new
        alone = begins & np.concatenate((begins[1:], [True]))
        alone[0] &= not len(first)
        out = fresh & ~alone
        if out.any():
            yield rows(s[out], n[out], own[out])
        last_s, last_n = s[-1:], n[-1:]
        first = none if alone[-1] else own[-1:]


@F.pandas_udf(T.BooleanType())
def linked(a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether two sets, as sorted 64-bit hashes in bytes, overlap enough."""
    out = []
    for x, y in zip(a, b):
        x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        both = np.concatenate((x, y))
        both.sort()
        common = int(np.count_nonzero(both[1:] == both[:-1]))
        out.append(100 * common >= LINK_PERCENT * (len(both) - common))
    return pd.Series(out, dtype=bool)


@F.pandas_udf(T.BinaryType())
def shingle_bytes(text: pd.Series) -> pd.Series:
    return pd.Series([shingles(t).tobytes() for t in text], dtype=object)


def is_row(name: str) -> Column:
    """Whether a row has the id and text hash that the struct column ``name`` holds."""
    return F.col("doc_id").eqNullSafe(F.col(f"{name}.doc_id")) & (F.col("text_key") == F.col(f"{name}.text_key"))


def sets_of(asked: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The shingles of the asked nodes, from one document each."""
    wanted = nodes.join(asked, "node").select("node", "stands")
    return (docs.join(wanted, is_row("stands")).groupBy("node").agg(F.first("text").alias("text"))
            .select("node", shingle_bytes("text").alias("hashes")))


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sets really overlap enough."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("hashes").alias(f"{name}_hashes"))
    return written(pairs.join(side("a"), "a").join(side("b"), "b")
                   .filter(linked("a_hashes", "b_hashes")).drop("a_hashes", "b_hashes"))


def rare_shingles(sets: DataFrame) -> DataFrame:
    """Per node its rarest shingles, so many that two linked nodes share at least one of them.

    ``left`` counts the shingles from this one on, in that order. Rarity comes from ``COUNTERS`` shared counters over all the sets. Any fixed order gives the same
    links; a rare-first order gives few pairs.
    """
    def count(batches):
        totals = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for data in batch["hashes"]:
                np.add.at(totals, (np.frombuffer(data, np.uint64) % np.uint64(COUNTERS)).astype(np.int64), 1)
        used = np.flatnonzero(totals)
        yield pd.DataFrame({"counter": used, "n": totals[used]})

    found = sets.select("hashes").mapInPandas(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(COUNTERS, np.int32)
    totals[found["counter"]] = np.minimum(found["n"], 2**31 - 1)
    shared = sets.sparkSession.sparkContext.broadcast(totals)

    def pick(batches):
        for batch in batches:
            nodes, roots, left, picked, sizes = [], [], [], [], []
            for node, root, data in zip(batch["node"], batch["root"], batch["hashes"]):
                hashes = np.frombuffer(data, np.uint64)
                n = len(hashes) - -(-LINK_PERCENT * len(hashes) // 100) + 1
                order = np.lexsort((hashes, shared.value[(hashes % np.uint64(COUNTERS)).astype(np.int64)]))
                picked.append(hashes[order[:n]].astype(np.int64))
                nodes.append(np.full(n, node))
                roots.append(np.full(n, root))
                left.append(np.arange(len(hashes), len(hashes) - n, -1))
                sizes.append(np.full(n, len(hashes)))
            if picked:
                yield pd.DataFrame({name: np.concatenate(values) for name, values in
                                    (("shingle", picked), ("node", nodes), ("root", roots), ("left", left), ("size", sizes))})

    return sets.mapInPandas(pick, "shingle long, node long, root long, left long, size long")


def settled(edges: DataFrame) -> bool:
    """Whether every node either hangs on one other node or has others hanging on it, never both."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))).alias("e")).select("e.*")
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("n")).filter("up > 0 and n > 1").count() == 0


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that links lead to.

    Every round hangs each node's larger neighbours, then its smaller ones, on the smallest of
    them, so chains shorten by half; it ends when every node hangs directly on its group's smallest.
    """
    def smallest_of(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("least"))

    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())
    while not settled(edges):
        both = edges.union(edges.select("b", "a"))
        least = smallest_of(both).withColumn("least", F.least("a", "least"))
        up = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        up = written(up.filter("a != b").distinct())
        least = smallest_of(up)
        down = up.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                                            F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        edges = written(down.select("e.*").filter("a != b").distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def in_several_groups(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` stands in more than one group."""
    mixed = rows.groupBy(key).agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    return rows.join(mixed, key, "left_semi")


def pairs_across(rare: DataFrame, central: bool) -> DataFrame:
    """Nodes of different groups that share a rare shingle and may have enough in common.

    With ``central``, only one node of each shingle meets the others: the one where the shingle
    comes earliest in rare-first order, since it has the fewest shingles of its own.
    """
    rare = in_several_groups(rare, "shingle").select(
        "shingle", F.struct((F.col("left") / F.col("size")).alias("share"), "node", "root", "left", "size").alias("b"))
    others = rare.groupBy("shingle").agg(F.max("b").alias("a")) if central else rare.withColumnRenamed("b", "a")
    once = F.lit(True) if central else F.col("a.node") < F.col("b.node")
    # two sets have at most ``left`` shingles in common from the first common one on; 80 % needs 4/9 of both sizes
    enough = 9 * F.least("a.left", "b.left") >= 4 * (F.col("a.size") + F.col("b.size"))
    return written(others.join(rare, "shingle").filter(once & enough & (F.col("a.root") != F.col("b.root")))
                   .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"),
                           F.col("a.root").alias("a_root"), F.col("b.root").alias("b_root")).distinct())


def regrouped(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """``rows`` with each ``root`` replaced by the one it was merged into."""
    into = merged.select(F.col("node").alias("root"), F.col("root").alias("into"))
    return rows.join(into, "root", "left").withColumn("root", F.coalesce("into", "root")).drop("into")


def grouped_rows(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text_key``, ``n_shingles`` and its group's smallest id (``component_id``) and row (``stands``)."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    base = written(docs.mapInArrow(_sets, "doc_id long, text_key long, n_shingles long, node long"))
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")   # rows with an id come first
    nodes = base.filter("n_shingles > 0").groupBy("node").agg(F.min(row).alias("stands"))
    signed = docs.select("text").mapInPandas(_signed, "signature long, node long")
    shared = written(signed.repartition("signature").sortWithinPartitions("signature", "node")
                     .mapInArrow(_shared, "signature long, node long, first long"))

    # first pass: each node against the first nodes with which it shares several signatures
    pairs = written(shared.filter("first < node").groupBy(F.col("first").alias("a"), F.col("node").alias("b"))
                    .agg(F.count("*").alias("n")).filter(F.col("n") >= FIRST_PASS_SHARED).select("a", "b"))
    asked = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    roots = components(verified(pairs, written(sets_of(asked, nodes, docs))))

    # second pass: nodes of different groups that still share signatures
    members = shared.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    apart = written(in_several_groups(members, "signature").select("node", "root").distinct())
    sets = written(sets_of(apart.select("node"), nodes, docs).join(apart, "node"))
    rare = written(rare_shingles(sets))
    grouped = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    for central in (True, False):
        links = verified(pairs_across(rare, central), sets)
        merged = components(links.select(F.col("a_root").alias("a"), F.col("b_root").alias("b")))
        rare, grouped = regrouped(rare, merged), regrouped(grouped, merged)

    smallest = grouped.groupBy("root").agg(F.min("stands").alias("stands"))
    labels = grouped.drop("stands").join(smallest, "root").select("node", "stands")
    return (base.join(labels, "node", "left")
            .select("doc_id", "text_key", "n_shingles", "stands", F.when(F.col("n_shingles") > 0, F.col("stands.doc_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id of its group."""
    return grouped_rows(docs).select("doc_id", "n_shingles", "component_id")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each group, unchanged; of rows with the same id and text, one stays.

    Texts without words are in no group. Where they have no id either, nothing shows that they are copies, and all stay.
    """
    kept = written(grouped_rows(docs).filter((F.col("n_shingles") == 0) | is_row("stands")).groupBy("doc_id", "text_key")
                   .agg(F.when((F.max("n_shingles") == 0) & F.col("doc_id").isNull(), 1).otherwise(F.count("*")).alias("n")))
    keep = lambda rows: docs.join(kept.filter(rows).select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key")),
                                  F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.xxhash64("text") == F.col("kept_key")), "left_semi")
    return keep("n = 1").union(keep("n > 1").dropDuplicates(["doc_id", "text"]))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates(read(spark, folder, "documents"))
