"""Pack documents into fixed-size training windows by best fit with conflicts.

Texts longer than a window are cut into full windows and a rest. Within a
shard, rests and short texts are placed longest first: each goes to the open
window with the least room that still takes it, provided the window holds no
text of the same duplicate cluster and fewer than ``per_source`` texts of the
same source. The search starts at the tightest fitting window and moves on to
its successors until one is compatible; if none is, a new window is opened.

Shards are drawn by a hash of the document, so a source or a cluster with a
third of all rows spreads evenly, and one shard is about ``PIECES_PER_SHARD``
rows, whatever the size of the table.

An empty or null text yields one row with length 0 and no window. Rows that
repeat are packed as often as they occur. Columns other than the named ones are
ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebook.llm.shared import read

WINDOW_CHARS = 8192
PER_SOURCE = 2
PIECES_PER_SHARD = 10_000
PACKED = "doc_id long, piece int, start long, n_chars long, window_id long, window_offset long"


class BestFit:
    """Open windows ordered by room left, with bitmaps of the sources and clusters they hold."""

    def __init__(self, capacity: int, n_sources: int, n_clusters: int, n_pieces: int, per_source: int):
        self.capacity, self.per_source = capacity, per_source
        self.room = np.empty(0, np.int64)     # ascending
        self.window = np.empty(0, np.int64)   # window at the same place in that order
        words = lambda n: n // 64 + 1
        # source plane k marks windows that hold more than k texts of a source
        self.sources = np.zeros((per_source, words(n_sources), n_pieces), np.uint64)
        self.clusters = np.zeros((words(n_clusters), n_pieces), np.uint64)
        self.used = 0
        self.last_key, self.last_room = None, (0, -1)

    def place(self, length: int, source: int, cluster: int) -> tuple[int, int]:
        """The window for one text and the offset in it. ``cluster`` is -1 for a text without copies."""
        if not length:
            return 0, 0
        s_word, s_bit = source // 64, np.uint64(1 << source % 64)
        c_word, c_bit = cluster // 64, np.uint64(1 << cluster % 64)
        full = self.sources[self.per_source - 1, s_word]
        at, found, step = int(np.searchsorted(self.room, length)), -1, 64
        while at < len(self.room):
            windows = self.window[at:at + step]
            taken = full[windows] & s_bit
            if cluster >= 0:
                taken = taken | (self.clusters[c_word, windows] & c_bit)
            free = np.flatnonzero(taken == 0)
            if len(free):
                found = at + int(free[0])
                break
            at, step = at + step, step * 4
        if found >= 0:
            window, room = int(self.window[found]), int(self.room[found])
            self.room, self.window = np.delete(self.room, found), np.delete(self.window, found)
        else:
            window, room, self.used = self.used, self.capacity, self.used + 1
        for plane in self.sources[:, s_word]:
            if not plane[window] & s_bit:
                plane[window] |= s_bit
                break
        if cluster >= 0:
            self.clusters[c_word, window] |= c_bit
        if room > length:
            to = int(np.searchsorted(self.room, room - length))
            self.room = np.insert(self.room, to, room - length)
            self.window = np.insert(self.window, to, window)
        return window, self.capacity - room


def pack_shard(pieces: pd.DataFrame, capacity: int, per_source: int) -> pd.DataFrame:
    pieces = pieces.sort_values(["n_chars", "cluster", "source", "doc_id", "piece"],
                                ascending=[False, True, True, True, True], kind="stable")
    copies = pieces["cluster"].map(pieces["cluster"].value_counts()).to_numpy() > 1
    cluster = np.where(copies, pd.factorize(pieces["cluster"].where(copies))[0], -1)
    source = pd.factorize(pieces["source"].fillna(""))[0]
    fit = BestFit(capacity, source.max() + 1, cluster.max() + 1, len(pieces), per_source)
    placed = [fit.place(n, s, c) for n, s, c in zip(pieces["n_chars"].tolist(), source.tolist(), cluster.tolist())]
    windows = pd.DataFrame(placed, index=pieces.index, columns=["window_id", "window_offset"])
    windows["window_id"] += pieces["shard"] * 2**32
    pieces[windows.columns] = windows.astype("Int64").mask(pieces["n_chars"] == 0)
    return pieces.drop(columns=["shard", "source", "cluster"])


def pack_documents(docs: DataFrame, capacity: int = WINDOW_CHARS, per_source: int = PER_SOURCE,
                   with_text: bool = False) -> DataFrame:
    """One row per piece of text: where it starts in its document, and its window and offset there.

    ``capacity`` is in code points. Equal texts form a duplicate cluster. ``with_text`` adds the piece's text.
    """
    length = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    text = [F.coalesce("text", F.lit("")).alias("text")] if with_text else []
    rows = docs.select("doc_id", "source", length.alias("length"), F.xxhash64("text").alias("cluster"), *text)
    last = F.floor((F.col("length") - 1) / capacity)
    pieces = (rows.withColumn("piece", F.explode(F.sequence(F.lit(0), F.greatest(last, F.lit(0)).cast("int"))))
              .withColumn("start", F.col("piece") * F.lit(capacity).cast("long"))
              .withColumn("n_chars", F.least(F.lit(capacity), F.col("length") - F.col("start"))))
    if with_text:
        pieces = pieces.withColumn("text", F.substring("text", F.col("start").cast("int") + 1, F.lit(capacity)))
    n_pieces = docs.agg(F.sum(F.floor(F.coalesce(F.length("text"), F.lit(0)) / capacity) + 1)).first()[0] or 0
    shards = max(1, -(-n_pieces // PIECES_PER_SHARD))
    return (pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece", F.lit("shard")), F.lit(shards)))
            .drop("length").groupBy("shard")
            .applyInPandas(lambda pdf: pack_shard(pdf, capacity, per_source),
                           PACKED + ", text string" * with_text))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Windows of 8,192 characters over all documents, at most two texts of a source in each."""
    return pack_documents(read(spark, folder, "documents"))
