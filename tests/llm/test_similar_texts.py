"""Sketch-based deduplication, spelling variants and importance resampling against plain versions, on texts made up for the tests."""

import math
import re
from collections import Counter
from zlib import crc32

import pytest

from carebook.llm import importance, sketch_dedup, spelling

BASE = [f"w{i}" for i in range(120)]
TEXTS = [None, "", " \n", "one two", "One two", " ".join(BASE), " ".join(BASE[:60] + ["x"] + BASE[61:]), " ".join(BASE[:40] + list("abcdefgh") + BASE[48:]),
         " ".join(f"long{i}" for i in range(3000)), " ".join(f"long{i}" for i in range(3000) if i != 1500), "größe Größe größen gröse " * 4]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, node string, n_words long")   # one repeated row


def test_sketch_groups_equal_all_pairs(docs):
    def runs(t):
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        return {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set()
    sets, group = [runs(t) for t in TEXTS], list(range(len(TEXTS)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    found = [tuple(r) for r in sketch_dedup.near_duplicate_groups(docs).collect()]
    assert len(found) == len(TEXTS) + 1
    assert set(found) == {(i, len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group))}


def test_near_words_equal_edit_distance(spark):
    words = "house houses hose hause mouse mousse haus größe größen grösse abcde abcdef bcdef aabcde edcba".split()
    def one_apart(a, b):
        cut = lambda w: {(i, w[:i] + w[i + 1:]) for i in range(len(w))}
        return a != b and (b in {w for _, w in cut(a)} or a in {w for _, w in cut(b)} or (len(a) == len(b) and bool(cut(a) & cut(b))))
    rows = spark.createDataFrame([(w, 3 ** (i % 4)) for i, w in enumerate(words)], "word string, n long")
    assert {(r.word, r.near) for r in spelling.near_words(rows).collect()} == {(a, b) for a in words for b in words if one_apart(a, b)}


def test_forms_lead_to_the_most_frequent_word(spark):
    rows = spark.createDataFrame([("abcde", 100), ("abcdef", 20), ("abcdefg", 4), ("zzzzz", 3)], "word string, n long")
    found = {r.word: (r.form, r.root, r.n_near) for r in spelling.variants(rows).collect()}
    assert found == {"abcde": (None, "abcde", 1), "abcdef": ("abcde", "abcde", 2), "abcdefg": ("abcdef", "abcde", 1), "zzzzz": (None, "zzzzz", 0)}


@pytest.mark.parametrize("longest", [1, 2])
def test_weights_equal_plain_counts(spark, docs, longest):
    def buckets(t):
        w = re.findall(rb"[0-9a-z\x80-\xff]+", (t or "").encode().lower())
        return [crc32(b" ".join(w[i:i + k])) % importance.BUCKETS for k in range(1, longest + 1) for i in range(len(w) - k + 1)]
    texts, target = [*TEXTS, TEXTS[5]], ["w1 w2 w3 one"]
    s, t = Counter(b for x in texts for b in buckets(x)), Counter(b for x in target for b in buckets(x))
    size = importance.BUCKETS
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + size) / ((s[b] + 1) * (t.total() + size))))
    wanted = {i: (len(buckets(x)), sum(map(gain, buckets(x))) // max(1, len(buckets(x)))) for i, x in enumerate(TEXTS)}
    found = importance.weighted(docs, spark.createDataFrame([(x,) for x in target], "text string"), longest).collect()
    assert {r.doc_id: (r.n_features, r.weight) for r in found} == wanted


def test_empty_tables(docs):
    none = docs.limit(0)
    assert sketch_dedup.near_duplicate_groups(none).count() == spelling.spelling_variants(none).count() == importance.resampled(none, none).count() == 0
