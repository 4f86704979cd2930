"""Sample documents so that token shares meet target weights for source, language and topic.

Documents are counted into cells, one per (source, language, topic). Iterative
proportional fitting then rakes the cells' token weights: each round scales them
to the target shares of the sources, then of the languages, then of the topics.
A cell's final weight over its tokens, relative to one rate for all cells, is how
often each of its documents is wanted: below one it is the probability that the
document stays, above one the document is repeated. A hash of the document
decides, so a repeated run keeps the same rows.

The rate is such that cells with a tenth of the tokens at most need repeats, and
that the sample has no more tokens than the documents it is drawn from. So a rare
source or language is repeated to reach its share and never thins out the others.

Tokens are estimated as one per four UTF-8 bytes. Targets are given per margin
either as a mapping of value to weight (values left out get 0) or as a power:
with 0.9, a source with share s gets a weight in proportion to s**0.9, which
tempers large sources without naming any. Null sources and languages are values
of their own; rows with null or empty text count one token. Repeated rows share
one decision. An empty table gives an empty result.

Raking works on cells, never on documents, so a source with a third of all rows
is a handful of rows there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carebook.llm.shared import read, written

MARGINS: dict[str, float | dict[str, float]] = {"source": 0.9, "lang": 0.9, "topic": 0.9}
ROUNDS = 8
REPEATED_SHARE = 0.1   # of all tokens, at most so many are in cells whose documents are repeated
NO_VALUE = "(none)"


def topic_of(text: Column) -> Column:
    """A coarse kind of content: legal notices, tables, text with long numbers, or prose."""
    return (F.when(text.rlike("(?i)licen[sc]e"), "legal").when(text.contains(" | "), "tables")
            .when(text.rlike("[0-9]{4}"), "figures").otherwise("prose"))


def rake(cells: DataFrame, margins: dict, rounds: int = ROUNDS) -> DataFrame:
    """Add ``weight`` to cells of ``tokens``: their tokens scaled until every margin has its target shares."""
    sums = {c: F.sum("tokens").over(Window.partitionBy(c)) for c in margins}
    targets = {}
    for c, wanted in margins.items():
        if isinstance(wanted, dict):
            pairs = [F.lit(x) for pair in wanted.items() for x in pair]
            targets[c] = F.coalesce(F.create_map(*pairs)[F.col(c)], F.lit(0.0)) if pairs else F.lit(0.0)
        else:
            targets[c] = F.pow(sums[c], F.lit(float(wanted)))
        cells = cells.withColumn(f"target_{c}", targets[c])
    cells = cells.withColumn("weight", F.col("tokens").cast("double"))
    for _ in range(rounds):
        for c in margins:
            have = F.sum("weight").over(Window.partitionBy(c))
            cells = cells.withColumn("weight", F.when(have > 0, F.col("weight") * F.col(f"target_{c}") / have)
                                     .otherwise(0.0))
    return cells.drop(*[f"target_{c}" for c in margins])


def mixture(docs: DataFrame, margins: dict | None = None, seed: int = 1) -> DataFrame:
    """Every document (as the struct ``doc``) with its cell, ``n_tokens``, ``probability``, ``copies`` and ``kept``."""
    margins = margins or MARGINS
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce("source", F.lit(NO_VALUE)).alias("source"),
                       F.coalesce("lang", F.lit(NO_VALUE)).alias("lang"),
                       topic_of(F.coalesce("text", F.lit(""))).alias("topic"),
                       F.greatest(F.lit(1), F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / 4)).alias("n_tokens"))
    cells = rows.groupBy("source", "lang", "topic").agg(F.sum("n_tokens").alias("tokens"))
    weighted = written(rake(written(cells), margins)).withColumn("ratio", F.col("weight") / F.col("tokens"))
    rate = weighted.filter("weight > 0").agg(F.greatest(F.percentile("ratio", 1 - REPEATED_SHARE, F.col("tokens")),
                                                        F.sum("weight") / F.sum("tokens"))).first()[0] or 1.0
    chance = F.pmod(F.xxhash64("doc.doc_id", "doc.text", F.lit(seed)), F.lit(2**53)) / F.lit(float(2**53))
    wanted = F.round(F.col("ratio") / rate, 9)   # rounded so that equal ratios do not differ in their last digits
    return (rows.join(weighted.select("source", "lang", "topic", wanted.alias("wanted")), ["source", "lang", "topic"])
            .withColumn("probability", F.least(F.lit(1.0), "wanted"))
            .withColumn("copies", F.floor("wanted") + (chance < F.col("wanted") - F.floor("wanted")).cast("int"))
            .withColumn("kept", F.col("copies") > 0).drop("wanted"))


def sampled(docs: DataFrame, margins: dict | None = None) -> DataFrame:
    """The documents that stay, with their own columns; one row for each copy."""
    return (mixture(docs, margins).filter("kept").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select("doc.*"))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's cell, sampling probability and decision under tempered shares."""
    return (mixture(read(spark, folder, "documents"))
            .select("doc.doc_id", "source", "lang", "topic", "n_tokens", "probability", "copies", "kept"))
