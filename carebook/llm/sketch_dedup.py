"""Near-duplicate removal with bottom-k sketches.

A document's set holds its distinct runs of three words. Two documents link when their
sets overlap by 85 % or more of their union; linked documents form groups, and one
document of each group is kept.

One hash function orders all runs; a set's sketch is its ``KEPT`` smallest hash values, or
all of them in a small set. Linked sets have most values of their sketches in common:
``least_shared`` tells how many at least, with a chance under ``MISSED`` of fewer for a pair at
exactly 85 % (sets whose sketch is complete can't miss). The work goes in four steps:

1. Inverted lists over the ``SCREENED`` smallest values tell how many sets retain each. Values
   that one set alone retains link nothing, so a set without enough shared values is
   done: most texts leave here, also those that merely quote a common passage.
2. The others do the same again with whole sketches. Of what is left, only the lists of a set's least
   frequent shared values are read, so many that two linked sets meet in one.
3. The smallest values of both sketches together estimate the overlap, and pairs clearly below 85 % go.
4. The full sets of the remaining pairs are compared exactly.

To keep a large group from giving all its pairs, each list first compares its most typical
set, the one with the smallest share of values of its own, with the others; then only sets still in
different groups meet. No link between groups is lost.

Letters A-Z are lower-cased; words are runs of characters other than space and tab to carriage
return. A text of one or two words has one run, itself. Null and empty texts have none, link with
nothing and keep their own id. Repeated rows and equal texts are in one group. Rows without an
id take part; a group's id is the smallest one it has. Very long texts are taken whole, other columns are
left as they are, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carebook.llm.fingerprints import mix, slice_hashes
from carebook.llm.ngram_join import components, in_several_groups, regrouped
from carebook.llm.shared import read, written

RUN_WORDS = 3
LINK_PERCENT = 85
KEPT = 1024
SCREENED = 64
MISSED = 1e-12

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_PLACES = mix(np.arange(101, 101 + RUN_WORDS, dtype=np.uint64)) | np.uint64(1)


def least_shared(kept: int) -> int:
    """How many of the ``kept`` smallest values of a union linked sets both have, but for a chance of ``MISSED``."""
    share, chance, n = LINK_PERCENT / 100, 0.0, 0
    while True:
        chance += comb(kept, n) * share**n * (1 - share)**(kept - n)
        if chance > MISSED:
            return n
        n += 1


LEAST_SHARED = {kept: least_shared(kept) for kept in (SCREENED, KEPT)}


def word_runs(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's runs of words."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], _SPACE[data], [True]))))
    words = slice_hashes(data, edges[::2], edges[1::2])
    length = min(len(words), RUN_WORDS)
    if not length:
        return np.empty(0, np.uint64)
    sums = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        sums += words[i:i + len(sums)] * _PLACES[i]
    return np.unique(mix(sums))


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, nodes, sketches = [], [], []
        for text in batch.column("text"):
            runs = word_runs(text.as_py())
            sizes.append(len(runs))
            nodes.append(int(np.sum(mix(runs ^ np.uint64(0x2545F4914F6CDD1D)), dtype=np.uint64).astype(np.int64)))
            sketches.append(runs[:SCREENED].tobytes())
        yield pa.record_batch([batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                               pa.array(sketches, pa.binary())], names=["doc_id", "text_key", "size", "node", "sketch"])


def _values(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            found = [np.frombuffer(s, np.int64) for s in batch["sketch"]]
            yield pd.DataFrame({"node": np.repeat(batch["node"].to_numpy(), [len(f) for f in found]), "value": np.concatenate(found)})


@F.pandas_udf(T.BooleanType())
def likely(a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether the smallest values of both sketches together allow an overlap of 85 %."""
    out = []
    for x, y in zip(a, b):
        x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        union, times = np.unique(np.concatenate((x, y)), return_counts=True)
        shared = int(np.count_nonzero(times[:KEPT] == 2))
        complete = len(x) < KEPT and len(y) < KEPT
        out.append(100 * shared >= LINK_PERCENT * len(union) if complete and len(union) <= KEPT else shared >= LEAST_SHARED[KEPT])
    return pd.Series(out, dtype=bool)


@F.pandas_udf(T.BooleanType())
def linked(a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether two full sets overlap enough."""
    out = []
    for x, y in zip(a, b):
        x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        common = len(np.intersect1d(x, y, assume_unique=True))
        out.append(100 * common >= LINK_PERCENT * (len(x) + len(y) - common))
    return pd.Series(out, dtype=bool)


@F.pandas_udf(T.BinaryType())
def run_bytes(text: pd.Series) -> pd.Series:
    return pd.Series([word_runs(t).tobytes() for t in text], dtype=object)


def shared_values(sets: DataFrame, kept: int) -> DataFrame:
    """Sets of ``sets`` (``node``, ``size``, ``sketch`` of ``kept`` values) that retain enough values which others retain too.

    ``shared`` lists these values, the rarest first; ``needed`` of them at least are common to linked sets.
    """
    values = sets.select("node", "sketch").mapInPandas(_values, "node long, value long")
    several = values.groupBy("value").agg(F.count("*").alias("n")).filter("n > 1")
    # a set this small has a complete sketch, and so have its partners; larger ones may meet a cut sketch
    needed = F.when(100 * F.col("size") <= LINK_PERCENT * kept, F.ceil(LINK_PERCENT * F.col("size") / 100)).otherwise(LEAST_SHARED[kept])
    shared = values.join(several, "value").groupBy("node").agg(F.array_sort(F.collect_list(F.struct("n", "value"))).alias("shared"))
    return shared.join(sets.select("node", "size", needed.cast("int").alias("needed")), "node").filter(F.size("shared") >= F.col("needed"))


def listed(sets: DataFrame) -> DataFrame:
    """``node``, ``size``, ``own``, ``value`` and ``left`` for the inverted lists in which linked sets are sure to meet.

    ``own`` is the share of a set's sketch that no other set retains; ``left`` counts the shared values from this one on.
    """
    found = shared_values(sets, KEPT)
    return found.select("node", "size", (1 - F.size("shared") / F.least("size", F.lit(KEPT))).alias("own"),
                        F.size("shared").alias("shared"), F.posexplode(F.slice("shared", F.lit(1), F.size("shared") - F.col("needed") + 1)).alias("place", "s")
                        ).select("node", "size", "own", "s.value", (F.col("shared") - F.col("place")).alias("left"))


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs that the sketches allow and the full sets confirm."""
    def beside(rows: DataFrame, column: str) -> DataFrame:
        for name in "ab":
            rows = rows.join(sets.select(F.col("node").alias(name), F.col(column).alias(f"{column}_{name}")), name)
        return rows

    allowed = beside(pairs, "sketch").filter(likely("sketch_a", "sketch_b")).drop("sketch_a", "sketch_b")
    return written(beside(written(allowed), "runs").filter(linked("runs_a", "runs_b")).drop("runs_a", "runs_b"))


def may_link(a: str, b: str) -> Column:
    """Whether two entries of a list leave room for enough common values, if this is the first one both sets have.

    It is the first for one of the lists in which linked sets meet, as all sets order shared values alike.
    """
    sizes, left = (F.col(f"{a}.size"), F.col(f"{b}.size")), F.least(f"{a}.left", f"{b}.left")
    complete = F.greatest(*sizes) <= KEPT
    return ((100 * F.least(*sizes) >= LINK_PERCENT * F.greatest(*sizes))
            & F.when(complete, (100 + LINK_PERCENT) * left >= LINK_PERCENT * (sizes[0] + sizes[1])).otherwise(left >= LEAST_SHARED[KEPT]))


def grouped(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text_key``, ``n_shingles``, ``component_id`` and ``stands``, the row that stands for the group."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    base = written(docs.mapInArrow(_sketched, "doc_id long, text_key long, size long, node long, sketch binary"))
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")   # rows with an id come first
    copies = base.filter("size > 0").groupBy("node")
    nodes = written(copies.agg(F.min(row).alias("stands"), F.first("size").alias("size")))
    screened = shared_values(copies.agg(F.first("size").alias("size"), F.first("sketch").alias("sketch")), SCREENED).select("node")

    # the full sets of all nodes that may have a partner, from one document each
    chosen = nodes.join(screened, "node").select("node", "size", F.col("stands.doc_id").alias("id"), F.col("stands.text_key").alias("key"))
    sets = written(docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
                   .dropDuplicates(["node"]).select("node", "size", run_bytes("text").alias("runs"))
                   .withColumn("sketch", F.substring("runs", 1, 8 * KEPT)))
    lists = written(listed(sets))

    # each list's most typical node against the others
    entry = F.struct("own", "node", "size", "left")
    typical = lists.groupBy("value").agg(F.min(entry).alias("a"))
    pairs = lists.select("value", entry.alias("b")).join(typical, "value").filter(may_link("a", "b") & (F.col("a.node") != F.col("b.node")))
    roots = components(confirmed(pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct(), sets))
    lists = lists.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = nodes.select("node", "stands").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))

    # all nodes that share a list and are still in different groups
    apart = written(in_several_groups(lists, "value"))
    side = lambda name: apart.select("value", F.struct("node", "root", "size", "left").alias(name))
    pairs = side("a").join(side("b"), "value").filter((F.col("a.node") < F.col("b.node")) & (F.col("a.root") != F.col("b.root")) & may_link("a", "b"))
    pairs = pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b"), F.col("a.root").alias("root_a"), F.col("b.root").alias("root_b")).distinct()
    links = confirmed(pairs, sets)
    groups = regrouped(groups, components(links.select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))))

    smallest = groups.groupBy("root").agg(F.min("stands").alias("stands"))
    labels = groups.drop("stands").join(smallest, "root").select("node", "stands")
    has_runs = F.col("size") > 0
    return (base.drop("sketch").join(labels, "node", "left")
            .select("doc_id", "text_key", F.col("size").alias("n_shingles"), "stands",
                    F.when(has_runs, F.col("stands.doc_id")).otherwise(F.col("doc_id")).alias("component_id")))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (its group's smallest id) and whether it is ``kept``."""
    return grouped(docs).select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_sketch_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, found by their sketches."""
    return near_duplicate_groups(read(spark, folder, "documents"))
