"""Find license texts and notices by diagonal voting of word pairs.

Templates are short phrases and longer notices. Every pair of neighbouring words
of every document is hashed and joined to the places where templates have that
pair. A hit at document word ``i`` and template word ``j`` votes for the diagonal
``i - j``: an unbroken copy puts all its votes on one diagonal, and an inserted
or missing word moves the rest to a neighbouring one. Neighbouring diagonals are
merged, and spans with enough votes count. A vote needs equal words, not only equal hashes.

A phrase counts only where all its words stand consecutively. A notice of
more than ``SHORT`` words counts from ``MIN_COVER`` of its word pairs, a shorter one only as a whole. Words are runs of digits, letters and
non-ASCII characters, lower-cased; lower-casing non-ASCII letters as well cannot
create or hide an ASCII template word. A null text counts as empty. Rows equal in
``doc_id`` and text share their votes and each get the same result. An empty
table gives an empty result; further columns of any name are carried along untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carebook.llm.shared import read

# Word separators: every ASCII character that is no digit or letter.
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# Wording of common notices, as their publishers state it.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under cc by 4 0": "cc-by-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl",
    "all rights reserved": "all-rights-reserved",
}
MIN_COVER = 0.8
SHORT = 10      # templates of up to so many words must stand there whole
MAX_SHIFT = 2   # diagonals this far apart belong to one copy


def template_positions(spark: SparkSession) -> DataFrame:
    """One row per template and pair of neighbouring words; a fixed table of about a hundred rows."""
    rows = []
    for exact, templates in ((True, PHRASES), (False, NOTICES)):
        for text, label in templates.items():
            words = text.split()
            rows += [F.struct(F.xxhash64(F.lit(a), F.lit(b)).alias("pair"), F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(text).alias("template"),
                              F.lit(label).alias("label"), F.lit(exact).alias("exact"), F.lit(i).alias("at"),
                              F.lit(len(words) <= SHORT).alias("strict"),
                              F.lit(len(words)).alias("n"))
                     for i, (a, b) in enumerate(zip(words, words[1:]))]
    return spark.range(1).select(F.inline(F.array(*rows)))


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), NO_WORD), lambda w: w != "")


def voted_spans(rows: DataFrame) -> DataFrame:
    """Per document key, the spans that template word pairs vote for."""
    key, template = ["key_id", "key_text"], ["template", "label", "exact", "strict", "n"]
    pairs = F.transform(F.array(words_of(F.col("text"))), lambda w: F.zip_with(
        w, F.slice(w, 2, F.greatest(F.size(w), F.lit(1))),
        lambda a, b: F.struct(F.xxhash64(a, b).alias("pair"), a.alias("a"), b.alias("b"))))[0]
    # the words behind equal hashes are compared too, so every vote is verified
    hits = (rows.select(*key, F.posexplode(pairs).alias("place", "p")).select(*key, "place", "p.*")
            .join(F.broadcast(template_positions(rows.sparkSession)), ["pair", "a", "b"])
            .withColumn("diagonal", F.col("place") - F.col("at")))
    diagonals = (hits.groupBy(*key, *template, "diagonal")
                 .agg(F.count_distinct("at").alias("votes"), F.min("place").alias("first"), F.max("place").alias("last")))
    # each diagonal also votes for its near neighbours, so a word too many or too few does not split a copy
    shift = F.when(F.col("strict"), 0).otherwise(MAX_SHIFT)
    merged = (diagonals.withColumn("to", F.explode(F.sequence(F.col("diagonal") - shift, F.col("diagonal") + shift)))
              .groupBy(*key, *template, "to")
              .agg(F.sum("votes").alias("votes"), F.min("first").alias("start"), (F.max("last") + 2).alias("end"),
                   F.max(F.col("to") == F.col("diagonal")).alias("own"))
              .withColumn("cover", F.least(F.lit(1.0), F.col("votes") / (F.col("n") - 1)))
              .filter(F.col("own") & (F.col("cover") >= F.when(F.col("strict"), 1.0).otherwise(MIN_COVER))))
    span = F.struct("start", "end", "template", "label", "exact", "cover")
    return merged.groupBy(*key).agg(F.array_sort(F.collect_set(span)).alias("voted"))


def scan_licenses(docs: DataFrame, columns: Sequence[str] = ("*",)) -> DataFrame:
    """Each row (its ``columns`` as the struct ``doc``) with ``n_words`` and its ``spans`` in word positions.

    Columns that are not asked for stay out of the shuffles; without ``text`` those hold no texts.
    """
    rows = docs.select(F.struct(*columns).alias("doc"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce("doc_id", F.lit(-2**63)).alias("key_id"), F.xxhash64("text").alias("key_text"))
    none = F.array().cast("array<struct<start:int,end:int,template:string,label:string,exact:boolean,cover:double>>")
    return (rows.withColumn("n_words", F.size(words_of(F.col("text"))).cast("long")).drop("text")
            .join(voted_spans(rows), ["key_id", "key_text"], "left")
            .select("doc", "n_words", F.coalesce("voted", none).alias("spans")))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the places of the three license phrases, all labels, and the best cover of any template."""
    base = F.filter("spans", lambda s: s["exact"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform(base, lambda s: s["start"])
    return (scan_licenses(read(spark, folder, "documents"), ["doc_id"])
            .select("doc.doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
                    F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
                    labels(base).alias("base_labels"), labels(F.col("spans")).alias("labels"),
                    F.coalesce(F.array_max(F.transform("spans", lambda s: s["cover"])), F.lit(0.0)).alias("score")))
