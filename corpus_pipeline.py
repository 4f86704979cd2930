"""From raw documents to training windows, in five stages.

Each stage takes ``(spark, docs, folder)`` and works on every document that the
stage before it kept. Its result is written as Parquet to the cluster's shared
folder and read again, so a lost executor never repeats an earlier stage. All
stages but the last return the columns of ``documents``.

1. toxicity: abusive documents go
2. near_duplicates: one document of each group of near copies stays
3. secrets: found secrets are masked in the texts
4. mixture: documents are sampled so that token shares meet the target weights
5. packing: texts are cut and packed into windows of fixed size

Stages keep rows with null texts, sources or languages unless their own rule
decides otherwise; an empty table passes through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carebook.llm import mixing, ngram_join, packing, secret_scan, toxicity
from carebook.llm.shared import read, written


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return toxicity.without_toxic(docs, read(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return ngram_join.one_of_each_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return secret_scan.redacted(docs)


def sample_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.sampled(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack_documents(docs, with_text=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixture", sample_mixture),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read(spark, folder, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder))
    return docs
