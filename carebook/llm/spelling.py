"""Spelling variants: words one letter apart, grouped under their most frequent form.

Two words are near when one inserted, deleted or replaced letter turns one into the
other. Such an edit changes the counts of letters by one or two in all, so near words lie
close together when each word is a point of letter counts. Words of one length are dealt
to boxes by a k-d tree over these points. A word visits the boxes of its own length within
distance two and those of the next length within distance one; inside a box a second
k-d tree prunes by the bounds of each branch. Only the few words left are compared letter by letter.

The trees decide where words are compared and never which are: every word is in one
box, and a word visits each box that could hold a near one. The upper splits are fitted on up to
``SAMPLED_WORDS`` words, so that boxes hold about ``BOX_WORDS`` at any size of the vocabulary.

Words are runs of letters A-Z and of U+00C0 to U+00FF, A-Z lower-cased, of ``MIN_LETTERS`` or more
letters and ``MIN_COUNT`` or more occurrences. Null and empty texts have none; repeated rows count as often
as they occur; other columns are ignored; an empty table gives no words.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carebook.llm.shared import written

MIN_LETTERS = 5
MIN_COUNT = 3
FORM_RATIO = 2          # a form occurs at least this many times as often as its variant
LANES = 32              # letters are counted by code point modulo this: a-z stay apart
BOX_WORDS = 2_000
LEAF_WORDS = 24
SAMPLED_WORDS = 200_000
COUNTED_AT_ONCE = 500_000

_RUN = re.compile(rb"[a-z\xc0-\xff]+")


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` for the words of all texts, counted in each task before they are summed."""
    def rows(counts):
        return pd.DataFrame({"word": [w.decode("latin-1") for w in counts], "n": list(counts.values())}).astype({"n": "int64"})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                # one byte per character: those outside the alphabet become question marks
                counts.update(w for w in _RUN.findall((text or "").encode("latin-1", "replace").lower()) if len(w) >= MIN_LETTERS)
                if len(counts) > COUNTED_AT_ONCE:
                    yield rows(counts)
                    counts.clear()
        if counts:
            yield rows(counts)

    found = docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return found.filter(F.col("n") >= MIN_COUNT)


def letter_counts(words: list[bytes]) -> np.ndarray:
    """One row per word: how often it has the letters of each lane; distances stay right where a count is cut."""
    lengths = np.array([len(w) for w in words], np.int64)
    letters = np.frombuffer(b"".join(words), np.uint8).astype(np.int64) % LANES
    cells = np.repeat(np.arange(len(words)), lengths) * LANES + letters
    return np.minimum(np.bincount(cells, minlength=len(words) * LANES), 30_000).astype(np.int16).reshape(-1, LANES)


def halves(points: np.ndarray) -> tuple[int, int] | None:
    """The lane and limit that split points most evenly into those below the limit and the others; None if all are equal."""
    best = None
    for lane in np.flatnonzero(points.min(0) < points.max(0)):
        limit = max(int(np.median(points[:, lane])), int(points[:, lane].min()) + 1)
        odds = abs(2 * int(np.count_nonzero(points[:, lane] < limit)) - len(points))
        if best is None or odds < best[0]:
            best = odds, int(lane), limit
    return best and best[1:]


def outside(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The distance, summed over lanes, of each point from a box."""
    return (np.maximum(low - points, 0) + np.maximum(points - high, 0)).sum(-1)


def within(points: np.ndarray, asked: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``asked`` and ``points`` of all pairs at most ``distance`` apart, by a k-d tree over ``points``."""
    waiting = [(np.arange(len(points)), np.arange(len(asked)))]
    while waiting:
        members, askers = waiting.pop()
        branch = points[members]
        askers = askers[outside(asked[askers], branch.min(0), branch.max(0)) <= distance]
        if not len(askers):
            continue
        split = halves(branch) if len(members) > LEAF_WORDS else None
        if split:
            low = branch[:, split[0]] < split[1]
            waiting += [(members[low], askers), (members[~low], askers)]
            continue
        width = max(LANES, int(branch[0].sum()))
        for part in np.array_split(askers, len(askers) * len(members) * width // 4_000_000 + 1):   # bounds the memory
            a, b = np.nonzero(np.abs(asked[part][:, None] - branch[None]).sum(2) <= distance)
            yield part[a], members[b]


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of letters ``a`` become those of ``b`` by one replaced letter or, where ``b`` is longer, by one more."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    alike_before = np.cumprod(a == b[:, :-1], axis=1).sum(1)
    alike_after = np.cumprod((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return alike_before + alike_after >= a.shape[1]


class Boxes:
    """The upper splits of the k-d tree of each word length."""

    def __init__(self, sample: list[bytes], share: float):
        """``sample`` holds about ``share`` of all words."""
        self.splits: dict[int, dict[int, tuple[int, int]]] = defaultdict(dict)
        by_length = defaultdict(list)
        for word in sample:
            by_length[len(word)].append(word)
        for length, words in by_length.items():
            waiting = [(1, letter_counts(words))]
            while waiting:
                box, points = waiting.pop()
                split = halves(points) if len(points) > BOX_WORDS * share else None
                if split:
                    self.splits[length][box] = split
                    low = points[:, split[0]] < split[1]
                    waiting += [(2 * box, points[low]), (2 * box + 1, points[~low])]

    def __len__(self) -> int:
        return sum(len(splits) + 1 for splits in self.splits.values())

    def visits(self, length: int, points: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
        """Every box of a length with the places of the points at most ``distance`` from it; 0 gives each point's own box."""
        none = np.zeros(points.shape, np.int16)   # how far each point is beyond the splits passed so far, by lane
        waiting = [(1, np.arange(len(points)), none)]
        while waiting:
            box, askers, beyond = waiting.pop()
            if not len(askers):
                continue
            split = self.splits[length].get(box) if length in self.splits else None
            if split is None:
                yield box, askers
                continue
            lane, limit = split
            values = points[askers, lane]
            for side, gap in ((2 * box, values - limit + 1), (2 * box + 1, limit - values)):
                far = beyond.copy()
                far[:, lane] = np.maximum(far[:, lane], gap)
                near = far.sum(1) <= distance
                waiting.append((side, askers[near], far[near]))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every ordered pair of near words in ``words`` (``word``, ``n``)."""
    total = words.count()
    every = -(-total // SAMPLED_WORDS) or 1
    sample = [r.word.encode("latin-1") for r in words.filter(F.crc32("word") % every == 0).select("word").collect()]
    fitted = Boxes(sample, 1 / every)
    boxes = words.sparkSession.sparkContext.broadcast(fitted)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, rows in batch.groupby(batch["word"].str.len()):
                points, own = letter_counts([w.encode("latin-1") for w in rows["word"]]), np.zeros(len(rows), np.int64)
                for box, places in boxes.value.visits(length, points, 0):
                    own[places] = box
                yield rows.assign(length=length, box=own, lives=True)
                # of two boxes of one length, words of the first visit the second; shorter words visit longer ones
                for more in (0, 1):
                    for box, places in boxes.value.visits(length + more, points, 2 - more):
                        places = places if more else places[own[places] < box]
                        yield rows.iloc[places].assign(length=length + more, box=box, lives=False)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("lives", ascending=False, ignore_index=True)
        columns, n_lives, found = ["word", "near", "near_n"], int(rows["lives"].sum()), []
        words, counts = rows["word"].to_numpy(object), rows["n"].to_numpy()
        encoded = [w.encode("latin-1") for w in words]
        if n_lives:
            length, lengths = len(encoded[0]), np.array([len(w) for w in encoded])
            points = letter_counts(encoded[:n_lives])
            letters = np.frombuffer(b"".join(encoded[:n_lives]), np.uint8).reshape(-1, length)
            for more in (0, 1):
                places = np.flatnonzero(lengths == length - more)   # with the box's own words, which come first
                asked = [encoded[i] for i in places]
                asked_letters = np.frombuffer(b"".join(asked), np.uint8).reshape(-1, length - more)
                for a, b in within(points, letter_counts(asked), 2 - more) if asked else ():
                    near = one_edit(asked_letters[a], letters[b]) & ((places[a] >= n_lives) | (places[a] < b))
                    one, other = places[a[near]], b[near]
                    found += [(one, other), (other, one)]
        if not found:
            return pd.DataFrame(columns=columns)
        one, other = (np.concatenate(side) for side in zip(*found))
        return pd.DataFrame(dict(zip(columns, (words[one], words[other], counts[other]))))

    dealt = words.select("word", "n").mapInPandas(deal, "word string, n long, length int, box long, lives boolean")
    # few bytes but much work: Spark would put all boxes into one task
    return dealt.repartition(len(fitted) // 4 + 1, "length", "box").groupBy("length", "box").applyInPandas(compare, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms that begins at each word of ``forms`` (``word``, ``form``).

    Every round doubles the steps taken. A form is at least twice as frequent as its
    variant, so chains have no rings and end after a few rounds.
    """
    chains = written(forms.select("word", F.col("form").alias("root")))
    while True:
        further = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = written(chains.join(further, "root", "left"))
        chains = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.filter("next is not null").isEmpty():
            return chains


def variants(words: DataFrame) -> DataFrame:
    """Per word of ``words`` (``word``, ``n``): its form and root, the number of near words and the form's count.

    The form is the most frequent near word, of equals the first in code-point order, if it occurs
    at least ``FORM_RATIO`` times as often; else null. The root ends the chain of forms.
    """
    words = written(words.select("word", "n"))
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), F.col("near")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    has_form = F.col("best.near_n") >= FORM_RATIO * F.col("n")
    found = written(words.join(near, "word", "left").select(
        "word", F.when(has_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, F.col("best.near_n")).alias("form_n")))
    roots = last_forms(found.filter("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The variants among all words of the texts."""
    return variants(count_words(docs))
