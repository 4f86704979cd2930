"""Documents that resemble a target corpus, drawn by importance resampling.

Every run of one word (or of one and two) is a feature and falls into one of ``BUCKETS``
by the CRC-32 of its text. A bucket's gain is the logarithm of how much more often
the target uses it than the corpus does; a document's weight is the mean gain of its
features. Weights plus Gumbel noise, fixed per document, rank the documents, so the
best of them are a random draw in proportion to the weights.

A few words make up most of any text. The frequent ones are counted first and sent to
all tasks with their CRC state, frequent pairs with their bucket; only features outside
these tables are hashed where they occur. Both ways give the same bucket, so
the choice of frequent words changes the speed and never the totals.

Letters A-Z are lower-cased; words are runs of digits, letters a-z and all characters
beyond ASCII. Null and empty texts have no features and weight 0. Repeated rows count and
are ranked as often as they occur; rows without an id share one noise value. Ties go to the
smaller id. An empty corpus gives an empty result, an empty target equal chances up to
the smoothing. Other columns are kept; columns named like the results are replaced.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carebook.llm.shared import read, written

BUCKETS = 10_000
LONGEST_RUN = 1         # words in the longest feature, 1 or 2
FREQUENT = 50_000       # words, and pairs, that are sent to all tasks
FREQUENT_BYTES = 40     # longer words are never sent
COUNTED_AT_ONCE = 1_000_000
MIN_WORDS = 20
DRAWN_PERCENT = 10
NOISE_SEED = 2024

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def words(text: str | None) -> list[bytes]:
    return _WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


class WordStates(dict):
    """CRC states of frequent words; any other word is hashed when asked for."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


@dataclass
class Frequent:
    states: WordStates
    pairs: dict[tuple[bytes, bytes], int]


def feature_buckets(found: list[bytes], frequent: Frequent, longest: int = LONGEST_RUN) -> np.ndarray:
    """The bucket of every feature of one text."""
    states = [frequent.states[w] for w in found]
    if longest == 1:
        return np.array(states, np.int64) % BUCKETS
    second = [frequent.pairs.get(pair, -1) for pair in pairwise(found)]
    for i, bucket in enumerate(second):
        if bucket < 0:   # a rare pair goes on from its first word's state
            second[i] = crc32(b" " + found[i + 1], states[i]) % BUCKETS
    return np.concatenate((np.array(states, np.int64) % BUCKETS, np.array(second, np.int64)))


def frequent_features(docs: DataFrame, longest: int = LONGEST_RUN) -> Frequent:
    """The most frequent words and pairs of all documents, counted in each task and then summed."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                found = words(text)
                counts.update(found)
                if longest > 1:
                    counts.update(pairwise(found))
                if len(counts) > COUNTED_AT_ONCE:   # features that stay rare in a million are not frequent
                    counts = Counter(dict(counts.most_common(COUNTED_AT_ONCE // 2)))
        rows = [(*((f, None) if isinstance(f, bytes) else f), n) for f, n in counts.most_common(2 * FREQUENT)
                if max(map(len, [f] if isinstance(f, bytes) else f)) <= FREQUENT_BYTES]
        yield pd.DataFrame(rows, columns=["first", "second", "n"])

    totals = (docs.select("text").mapInPandas(count, "first binary, second binary, n long")
              .groupBy("first", "second").agg(F.sum("n").alias("n")))
    top = lambda rows: rows.orderBy(F.desc("n"), "first", "second").limit(FREQUENT).collect()
    states = WordStates({bytes(r["first"]): crc32(r["first"]) for r in top(totals.filter("second is null"))})
    pairs = top(totals.filter("second is not null")) if longest > 1 else []
    return Frequent(states, {(bytes(r["first"]), bytes(r["second"])): crc32(r["first"] + b" " + r["second"]) % BUCKETS for r in pairs})


def bucket_totals(docs: DataFrame, frequent, longest: int = LONGEST_RUN) -> np.ndarray:
    """How many features of all documents fall into each bucket; ``frequent`` is a broadcast variable."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                totals += np.bincount(feature_buckets(words(text), frequent.value, longest), minlength=BUCKETS)
        used = np.flatnonzero(totals)
        yield pd.DataFrame({"bucket": used, "n": totals[used]})

    found = (docs.select("text").mapInPandas(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    totals = np.zeros(BUCKETS, np.int64)
    totals[found["bucket"]] = found["n"]
    return totals


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the logarithm of target share over corpus share, both smoothed by one."""
    s_all, t_all = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log(float((int(t) + 1) * s_all) / float((int(s) + 1) * t_all)))
                     for s, t in zip(corpus, target)], np.int64)


def weighted(docs: DataFrame, target: DataFrame, longest: int = LONGEST_RUN) -> DataFrame:
    """``docs`` with ``n_words``, ``n_features`` and ``weight``, how much each text resembles the texts of ``target``."""
    send = docs.sparkSession.sparkContext.broadcast
    frequent = send(frequent_features(docs, longest))
    gain = send(gains(bucket_totals(docs, frequent, longest), bucket_totals(target, frequent, longest)))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = words(text)
            buckets = feature_buckets(found, frequent.value, longest)
            rows.append((len(found), len(buckets), int(gain.value[buckets].sum()) // max(1, len(buckets))))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    measures = ["n_words", "n_features", "weight"]
    return docs.withColumn("_w", weigh("text")).drop(*measures).select("*", "_w.*").drop("_w")


def scored(docs: DataFrame, seed: int = NOISE_SEED) -> DataFrame:
    """Weighted documents with ``score``: the weight plus Gumbel noise that depends on the id and the seed only."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    return docs.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share))))


def ranked(docs: DataFrame, percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """Scored documents with ``rank``, 1 for the best; null for those not drawn.

    ``percent`` of the documents with at least ``min_words`` words are drawn. Scores are whole
    numbers in a narrow range, so one row per score tells where its documents' ranks begin; only
    documents at or above the last drawn score are sorted, each score apart.
    """
    enough = F.coalesce(F.col("n_words") >= min_words, F.lit(False))
    best_first = Window.orderBy(F.desc("score"))
    begins = (docs.filter(enough).groupBy("score").agg(F.count("*").alias("n"))
              .select("score", F.coalesce(F.sum("n").over(best_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
                      F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("wanted"))
              .filter("before < wanted"))
    placed = docs.drop("rank").withColumn("_enough", enough).join(
        F.broadcast(begins.withColumn("_enough", F.lit(True))), ["score", "_enough"], "left")
    place = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last()))
    columns = [c for c in docs.columns if c != "rank"]
    return (placed.filter("before is not null").withColumn("place", place)
            .select(*columns, F.when(F.col("place") <= F.col("wanted"), F.col("place")).alias("rank"))
            .union(placed.filter("before is null").select(*columns, F.lit(None).cast("long"))))


def resampled(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, longest: int = LONGEST_RUN) -> DataFrame:
    """The drawn documents, unchanged but for their weight, score and rank."""
    return ranked(written(scored(weighted(docs, target, longest))), percent).filter("rank is not null")


def document_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight towards the benchmark texts, its score and, if drawn, its rank."""
    docs = weighted(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark"))
    scores = written(scored(docs).drop("text"))
    return ranked(scores).select("doc_id", "n_features", "weight", "score", "rank")
