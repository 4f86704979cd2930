"""Document quality by co-training two classifiers that see different things.

The text view sees the content: how often each pair of neighbouring bytes occurs.
The page view sees the record around it: source, language, size, lines, and how
well the page compresses. Both start from labelled documents. Over some rounds
each marks the unlabelled documents it is surest of, and the other one learns
from them. A last small model, fitted on labelled documents that neither view
learned from, calibrates and combines the two scores for all documents.

Only a bounded sample is used for fitting (``MAX_LABELLED``, ``MAX_UNLABELLED``,
chosen by a hash); every document is scored, over its whole text. Null texts,
sources and languages count as empty. Without labels of both classes every
document scores 0.5 and is kept.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carebook.llm.shared import read

MAX_LABELLED, MAX_UNLABELLED = 6000, 6000
ROUNDS, SHARE_PER_ROUND = 4, 0.05
TEXT_INPUTS, NAME_INPUTS = 512, 16
SLICE = 1 << 16


def text_view(data: bytes) -> np.ndarray:
    """Damped shares of hashed pairs of neighbouring bytes."""
    b = np.frombuffer(data, np.uint8).astype(np.int64)
    counts = np.bincount((b[:-1] * 263 + b[1:]) * 40503 % 65521 % TEXT_INPUTS, minlength=TEXT_INPUTS) if len(b) > 1 else np.zeros(TEXT_INPUTS)
    return np.sqrt(counts / max(1, len(b)))


def page_view(data: bytes, lang: str | None, source: str | None) -> np.ndarray:
    names = np.zeros(2 * NAME_INPUTS)
    names[zlib.crc32((lang or "").encode()) % NAME_INPUTS] = 1
    names[NAME_INPUTS + zlib.crc32((source or "").encode()) % NAME_INPUTS] = 1
    lines, size = data.count(b"\n") + 1, len(data) + 1
    packed = zlib.compressobj(1)
    stored = sum(len(packed.compress(data[i:i + SLICE])) for i in range(0, len(data), SLICE)) + len(packed.flush())
    ratio = stored / size
    return np.concatenate((names, [np.log(size) / 10, np.log(lines) / 5, np.log(size / lines) / 5, ratio, ratio ** 2,
                                   ratio * np.log(size) / 10, (data.count(b" ") + lines) / size * 5]))


def views(text: str | None, lang: str | None, source: str | None) -> np.ndarray:
    data = (text or "").encode("utf-8", "surrogatepass")
    return np.concatenate((text_view(data), page_view(data, lang, source))).astype(np.float32)


def fit(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton steps; the last weight is the constant."""
    x = np.hstack([x, np.ones((len(x), 1))]).astype(np.float64)
    w, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w


def logit(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return np.clip(x @ w[:-1] + w[-1], -15, 15)


def co_train(x: np.ndarray, y: np.ndarray, pool: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights of the text view, the page view and their combination."""
    parts = (slice(0, TEXT_INPUTS), slice(TEXT_INPUTS, None))
    calibrate = np.arange(len(y)) % 4 == 0
    known, answers = x[~calibrate], y[~calibrate]
    learned = [(known[:, part], answers) for part in parts]
    free = [np.ones(len(pool), bool), np.ones(len(pool), bool)]
    share = answers.mean()
    for _ in range(ROUNDS):
        scores = [logit(pool[:, part], fit(*learned[i])) for i, part in enumerate(parts)]
        for i, other in ((0, 1), (1, 0)):
            order = np.argsort(scores[i])
            order = order[free[other][order]]
            n = SHARE_PER_ROUND * len(pool)
            low, high = order[:int(n * (1 - share))], order[len(order) - int(n * share):]
            low, high = low[scores[i][low] < 0], high[scores[i][high] > 0]
            rows, marks = np.concatenate((low, high)), np.repeat([0.0, 1.0], [len(low), len(high)])
            free[other][rows] = False
            learned[other] = (np.vstack((learned[other][0], pool[rows][:, parts[other]])), np.concatenate((learned[other][1], marks)))
    weights = [fit(*rows) for rows in learned]
    both = np.stack([logit(x[calibrate][:, part], w) for part, w in zip(parts, weights)], 1)
    return (*weights, fit(both, y[calibrate]))


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, never learned from, for measuring accuracy."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) == 0, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, ...] | None:
    """Fit both views on a bounded sample; None without labels of both classes."""
    @F.pandas_udf(T.BinaryType())
    def inputs(text: pd.Series, lang: pd.Series, source: pd.Series) -> pd.Series:
        return pd.Series([views(*row).tobytes() for row in zip(text, lang, source)], dtype=object)

    rows = docs.select("doc_id", "text", "lang", "source")
    marked = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    order = (F.xxhash64("doc_id"), "doc_id")
    ids = marked.filter(~held_out(F.col("doc_id"))).orderBy(*order).limit(MAX_LABELLED)
    others = docs.select("doc_id").join(marked, "doc_id", "left_anti").orderBy(*order).limit(MAX_UNLABELLED)
    picked = ids.unionByName(others.withColumn("quality", F.lit(None).cast("int")))
    found = (rows.join(F.broadcast(picked), "doc_id").select("quality", inputs("text", "lang", "source").alias("x"), *order)
             .toPandas().sort_values("doc_id"))
    x = np.frombuffer(b"".join(found["x"]), np.float32).reshape(len(found), -1)
    known = found["quality"].notna().to_numpy()
    y = found["quality"].to_numpy(float)[known]
    if min((y == 0).sum(), (y == 1).sum()) < 8:
        return None
    return co_train(x[known], y, x[~known])


def score_documents(docs: DataFrame, model: tuple[np.ndarray, ...] | None) -> DataFrame:
    """Each row (as the struct ``doc``) with ``text_score``, ``page_score`` and the combined ``score``, 0 to 1."""
    names = ["text_score", "page_score", "score"]

    @F.pandas_udf(T.StructType([T.StructField(n, T.DoubleType()) for n in names]))
    def score(text: pd.Series, lang: pd.Series, source: pd.Series) -> pd.DataFrame:
        if model is None:
            return pd.DataFrame(0.5, index=text.index, columns=names)
        by_text, by_page, combined = model
        out = []
        for row in zip(text, lang, source):
            x = views(*row)
            both = np.array([logit(x[:TEXT_INPUTS], by_text), logit(x[TEXT_INPUTS:], by_page)])
            out.append((*both, logit(both, combined)))
        return pd.DataFrame(1 / (1 + np.exp(-np.array(out).reshape(-1, 3))), columns=names)

    return (docs.select(F.struct("*").alias("doc"), score("text", "lang", "source").alias("s")).select("doc", "s.*"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document and whether it is good enough to keep."""
    docs = read(spark, folder, "documents")
    return (score_documents(docs, learn(docs, read(spark, folder, "labels")))
            .select("doc.doc_id", held_out(F.col("doc.doc_id")).alias("held_out"), "text_score", "page_score", "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted"), (F.col("score") >= 0.5).alias("kept")))
