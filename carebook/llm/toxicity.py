"""Score documents for abuse with a learned lexicon, misspellings included.

The lexicon starts from a short list of insults and grows from labelled
documents: words and word beginnings that stand in toxic documents far more
often than chance allows, and hardly ever in clean ones. A Levenshtein automaton
of distance one is intersected with the lexicon's trie; its states are built as
words need them, so most words stop after a few letters. Each match is then read
in its context: inside quotation marks or after a reporting verb it counts as
quoted, elsewhere as direct. A logistic model weighs the matches of each passage of
about ``2 * HALF_PASSAGE`` words: those from the starting list, learned ones, misspelled
and quoted ones. The strongest passage gives the document's score, from 0 to 1. It must
stand out the more, the more passages there are, so a long clean text is not taken for
toxic because chance matches add up in it.

Only the text is scored. A null text counts as empty and gets the score of a
text without matches. Texts are read whole. Without usable labels the starting
list and starting weights apply. Repeated rows get equal scores, an empty table gives an
empty result, and further columns do not matter.

Learning uses at most ``MAX_TOXIC`` toxic and ``MAX_CLEAN`` clean labelled
documents, chosen by a hash; scoring covers all documents. Their words are counted
in Spark, so the driver holds counts and never texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carebook.llm.shared import read, written

MAX_TOXIC, MAX_CLEAN = 1500, 4500
STARTING_WORDS = ("idiot", "stupid", "moron", "trash", "loser", "clown", "pathetic", "disgusting", "scum", "worthless")
STARTING_WEIGHTS = (-3.0, 4.0, 2.0, 1.5, 0.5)   # constant, listed, learned, misspelled, quoted
# Common words one letter away from a word of the starting list.
NOT_MISSPELLED = frozenset("crash crown idiom loner looser lose loses lover lower thrash".split())
HALF_PASSAGE = 250         # words; passages overlap by half, so none cuts an outburst in two
REPORTING = frozenset("said says called calls wrote writes quote quoted reads term word".split())
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
STEM_LENGTHS = range(4, 9)
MISSPELLED_FROM = 5        # shorter terms must be spelled right
MIN_RATIO = 25             # how much likelier a term must be in toxic than in clean text
QUOTE_MARKS = '"“”«»„'
CONTEXT_CHARS = 60
MEMO_WORDS = 300_000
PAIRS_AT_ONCE = 100_000


class LexiconAutomaton:
    """Distance-one Levenshtein automaton intersected with a trie of words and stems.

    A state is a set of trie nodes with the edits spent on the way. ``match`` gives 2 for an exact
    word or stem, 1 for a misspelled word and 0 otherwise.
    """

    def __init__(self, words, stems):
        self.children, self.word, self.stem, self.fuzzy = [{}], [False], [False], [False]
        for term, is_stem in [*((w, False) for w in words), *((s, True) for s in stems)]:
            node, path = 0, [0]
            for c in term:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    for flags in (self.word, self.stem, self.fuzzy):
                        flags.append(False)
                node = self.children[node][c]
                path.append(node)
            (self.stem if is_stem else self.word)[node] = True
            if not is_stem and len(term) >= MISSPELLED_FROM:
                for n in path:
                    self.fuzzy[n] = True
        self.ids, self.states, self.steps, self.final = {}, [], [], []
        self.start = self._state({0: 0})
        self.memo: dict[str, int] = {}

    def _state(self, nodes: dict[int, int]) -> int:
        for node, edits in list(nodes.items()):   # a letter of the term may be missing in the text
            if edits == 0 and self.fuzzy[node] and node:
                for child in self.children[node].values():
                    if self.fuzzy[child]:
                        nodes.setdefault(child, 1)
        key = frozenset(nodes.items())
        if key not in self.ids:
            self.ids[key] = len(self.states)
            self.states.append(nodes)
            self.steps.append({})
            exact = any(e == 0 and (self.word[n] or self.stem[n]) for n, e in nodes.items())
            near = any(self.word[n] and self.fuzzy[n] for n in nodes)
            self.final.append((2 if exact else int(near), any(e == 0 and self.stem[n] for n, e in nodes.items())))
        return self.ids[key]

    def _step(self, state: int, c: str) -> int:
        to: dict[int, int] = {}
        for node, edits in self.states[state].items():
            if c in self.children[node] and (edits == 0 or self.fuzzy[self.children[node][c]]):
                child = self.children[node][c]
                to[child] = min(edits, to.get(child, 1))
            if edits == 0 and self.fuzzy[node] and node:   # the first letter must be right
                to.setdefault(node, 1)
                for child in self.children[node].values():
                    if self.fuzzy[child]:
                        to.setdefault(child, 1)
        found = self.steps[state][c] = self._state(to) if to else -1
        return found

    def _walk(self, word: str) -> int:
        state = self.start
        for c in word:
            to = self.steps[state].get(c)
            state = self._step(state, c) if to is None else to
            if state < 0:
                return 0
            if self.final[state][1]:
                return 2
        return self.final[state][0]

    def match(self, word: str) -> int:
        found = self.memo.get(word)
        if found is None:
            if len(self.memo) >= MEMO_WORDS:
                self.memo.clear()
            found = self.memo[word] = self._walk(word)
        return found


def quoted(text: str, start: int, end: int) -> bool:
    """Whether a match stands in quotation marks or shortly after a reporting verb."""
    before, after = text[max(0, start - CONTEXT_CHARS):start], text[end:end + CONTEXT_CHARS]
    if sum(c in QUOTE_MARKS for c in before) % 2 and any(c in QUOTE_MARKS for c in after):
        return True
    return not REPORTING.isdisjoint(WORD.findall(before)[-3:])


def matches_by_half(text: str | None, automaton: LexiconAutomaton) -> np.ndarray:
    """Listed, learned, misspelled and quoted matches in each half passage of a text; two halves at least."""
    low = (text or "").lower()
    words, match = WORD.findall(low), automaton.match
    counts = np.zeros((max(2, -(-len(words) // HALF_PASSAGE)), 4), np.int64)
    if any(match(w) for w in set(words)):
        for i, m in enumerate(WORD.finditer(low)):
            kind = match(m[0])
            if kind == 2 or (kind == 1 and m[0] not in NOT_MISSPELLED):
                column = 3 if quoted(low, *m.span()) else 2 if kind == 1 else int(m[0] not in STARTING_WORDS)
                counts[i // HALF_PASSAGE, column] += 1
    return counts


def totals(halves: np.ndarray) -> tuple[int, int, int]:
    """Direct, misspelled and quoted matches in the whole text."""
    listed, learned, misspelled, in_quotes = halves.sum(axis=0).tolist()
    return listed + learned, misspelled, in_quotes


def count_matches(text: str | None, automaton: LexiconAutomaton) -> tuple[int, int, int]:
    return totals(matches_by_half(text, automaton))


def strongest_passage(halves: np.ndarray, weights: np.ndarray) -> list[int]:
    """The match counts of the passage with the highest score, and the number of passages."""
    passages = halves[:-1] + halves[1:]
    best = int(np.argmax(inputs(passages) @ weights)) if passages.any() else 0
    return [*passages[best].tolist(), len(passages)]


@dataclass
class ToxicityModel:
    words: tuple[str, ...] = STARTING_WORDS
    stems: tuple[str, ...] = ()
    weights: tuple[float, ...] = STARTING_WEIGHTS

    def score_column(self, text: Column) -> Column:
        """Struct of ``score``, the three match counts and the ``strongest`` passage for a text column."""
        words, stems, weights = self.words, self.stems, np.array(self.weights)
        automata: list[LexiconAutomaton] = []   # built once per Python worker

        def score(texts: pd.Series) -> pd.DataFrame:
            if not automata:
                automata.append(LexiconAutomaton(words, stems))
            halves = [matches_by_half(t, automata[0]) for t in texts]
            strongest = [strongest_passage(h, weights) for h in halves]
            out = pd.DataFrame([totals(h) for h in halves], columns=["n_direct", "n_misspelled", "n_quoted"])
            out.insert(0, "score", probability(np.array(strongest, np.int64).reshape(-1, 5), weights))
            out["strongest"] = strongest
            return out

        return F.pandas_udf(score, "score double, n_direct long, n_misspelled long, n_quoted long, strongest array<long>")(text)


def inputs(counts: np.ndarray) -> np.ndarray:
    """Model inputs: a constant and the damped counts."""
    return np.hstack([np.ones((len(counts), 1)), np.log2(1 + counts)])


def probability(strongest: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Scores from strongest passages: the odds are shared among all passages that might have stood out by chance."""
    return 1 / (1 + strongest[:, 4] * np.exp(-inputs(strongest[:, :4]) @ weights))


def fit_weights(strongest: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Logistic regression drawn towards the starting weights, by Newton steps."""
    x, prior = inputs(strongest[:, :4]), np.array(STARTING_WEIGHTS)
    w = prior.copy()
    for _ in range(30):
        p = probability(strongest, w)
        gradient = x.T @ (toxic - p) - (w - prior)
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w)), gradient)
    return tuple(float(v) for v in w)


def terms_of(word: str) -> list[tuple[str, bool]]:
    """The word itself and its beginnings, each with whether it is a stem."""
    return [(word, False)] + [(word[:n], True) for n in STEM_LENGTHS if n < len(word)]


def word_contexts(sample: DataFrame) -> tuple[Counter, Counter]:
    """Per word of toxic and of clean texts, before how many different words it stands: near copies of a text add next to nothing."""
    def pairs(batches):
        seen = set()
        for batch in batches:
            for toxic, text in zip(batch["toxic"], batch["text"]):
                words = WORD.findall((text or "").lower())
                seen.update((toxic, *pair) for pair in zip(words, words[1:] + [""]))
                if len(seen) >= PAIRS_AT_ONCE:
                    yield pd.DataFrame(list(seen), columns=["toxic", "word", "next"])
                    seen.clear()
        if seen:
            yield pd.DataFrame(list(seen), columns=["toxic", "word", "next"])

    found = (sample.mapInPandas(pairs, "toxic int, word string, next string").distinct()
             .groupBy("toxic", "word").agg(F.count("*").alias("n")).toPandas())
    toxic, clean = (Counter(dict(zip(part["word"], part["n"].tolist()))) for part in (found[found["toxic"] == 1], found[found["toxic"] == 0]))
    return toxic, clean


def terms_count(contexts: Counter, wanted=None) -> Counter:
    """Contexts summed over the words of each term."""
    found = Counter()
    for word, n in contexts.items():
        for term in terms_of(word):
            if wanted is None or term in wanted:
                found[term] += n
    return found


def learn_terms(toxic: Counter, clean: Counter) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """Words and stems that mark toxic texts, besides the starting list, from the words' contexts."""
    if not toxic or not clean:
        return STARTING_WORDS, ()
    support = terms_count(toxic)
    share = toxic.total() / (toxic.total() + clean.total())
    # so many toxic contexts in a row that not even one of all terms would show them by chance
    least = math.ceil(math.log(10 * len(support)) / -math.log(share))
    support = {t: n for t, n in support.items() if n >= least}
    against = terms_count(clean, support)
    ratio = clean.total() / toxic.total()
    marks = {t: n for t, n in support.items() if n * ratio >= MIN_RATIO * (against[t] + 0.5)}
    words, stems = list(STARTING_WORDS), []
    by_word = {w: n for w, n in toxic.items() if w not in STARTING_WORDS}
    # strongest first; a term only counts for the words that no chosen term covers yet
    for term, is_stem in sorted(marks, key=lambda t: (-marks[t], t[1], -len(t[0]), t[0])):
        covered = [w for w in by_word if (w.startswith(term) if is_stem else w == term)]
        if sum(by_word[w] for w in covered) >= least:
            (stems if is_stem else words).append(term)
        for w in covered:
            del by_word[w]
    return tuple(dict.fromkeys(words)), tuple(stems)


def learn(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample of labelled documents; those with ``held_out`` ids are left out."""
    marked = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1))
    known = docs.select("doc_id").join(marked, "doc_id").distinct()
    toxic, clean = (known.filter(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
                    for value, most in ((1, MAX_TOXIC), (0, MAX_CLEAN)))
    sample = written(docs.select("doc_id", "text").join(F.broadcast(toxic.union(clean)), "doc_id").select("toxic", "text"))
    words, stems = learn_terms(*word_contexts(sample))
    found = sample.select("toxic", ToxicityModel(words, stems).score_column(F.col("text")).alias("s")).select("toxic", "s.*").toPandas()
    strongest = np.array(found["strongest"].tolist(), np.int64).reshape(-1, 5)
    return ToxicityModel(words, stems, fit_weights(strongest, found["toxic"].to_numpy(float)))


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, never learned from, for measuring accuracy. A null id is never held out."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) == 0, F.lit(False))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score stays below 0.5, unchanged."""
    return docs.filter(learn(docs, labels).score_column(F.col("text"))["score"] < 0.5)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score and verdict of every document, with its matches."""
    docs = read(spark, folder, "documents")
    model = learn(docs, read(spark, folder, "labels"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score_column(F.col("text")).alias("s"))
            .select("doc_id", "held_out", "s.score", (F.col("s.score") >= 0.5).cast("int").alias("predicted"),
                    "s.n_direct", "s.n_misspelled", "s.n_quoted"))
