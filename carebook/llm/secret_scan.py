"""Find secrets in documents through a trigram inverted index.

For each rule a Boolean query over three-letter pieces is derived from its
pattern: every text that matches contains, for each clause, all trigrams of at
least one alternative. The index holds one posting per document and trigram that
some rule asks for. Postings are intersected per rule, and only candidate
documents are matched against that rule's pattern. Rules whose pattern has no
mandatory trigram are matched against every text.

Spans count code points, with the end exclusive. A null text counts as empty.
Texts are scanned whole. Rows that are equal in ``doc_id`` and text share their
postings and each get the same result; a null ``doc_id`` is a key like any other.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as op
from re import _parser as patterns

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carebook.llm.shared import read

MAX_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    kind: str
    pattern: str
    value_group: int = 0   # this group must have at least ``least`` characters
    least: int = 1


ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

BASE_RULES = (
    Rule("assign", ASSIGNED, 2, 6),
    Rule("access", "AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", "[0-9a-f]{24,}"),
)
# A key runs through its END line. Where that is missing, it runs to the end of the base64 lines, the last of which may
# be short. Line breaks may be escaped. All repeats are possessive, so long keys need no deep matching.
_BREAK = r"(?:\s|\\+[nrt])*+"
_TO_END_LINE = r"[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
_BASE64_LINES = (rf"(?:{_BREAK}(?:Proc-Type|DEK-Info): [^\r\n\\]*+)*+"
                 rf"(?:(?:{_BREAK}[A-Za-z0-9+/=]{{16,}}+)++(?:{_BREAK}[A-Za-z0-9+/]{{1,15}}+={{0,2}}+(?=[\r\n\\]|$))?+)?+")

MORE_RULES = (
    Rule("private_key", f"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:{_TO_END_LINE}|{_BASE64_LINES})"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("login_url", r"[a-z][a-z0-9+.-]{1,15}://[^/\s:@]++:[^/\s:@]++@"),
    Rule("chat_token", "xox[abprs]-[A-Za-z0-9-]{10,}"),
)
RULES = BASE_RULES + MORE_RULES


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Clauses that all must hold; a clause holds if all trigrams of one alternative occur.

    Letters are lower-cased, as the index is. An empty list means that the pattern has no mandatory trigram.
    """
    clauses: list[list[frozenset[str]]] = []

    def flush(strings: set[str]) -> None:
        if min(map(len, strings)) >= 3:
            sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
            clauses.append(sorted((a for a in sets if not any(b < a for b in sets)), key=sorted))

    def exact(kind, value) -> set[str] | None:
        """Every string the item can match, or None if there are too many."""
        if kind is op.LITERAL:
            return {chr(value).lower()}
        if kind is op.IN and all(k is op.LITERAL for k, _ in value):
            return {chr(v).lower() for _, v in value}
        if kind is op.SUBPATTERN:
            return sequence(value[3])
        if kind is op.BRANCH:
            parts = [sequence(branch) for branch in value[1]]
            return None if None in parts else set().union(*parts)
        if kind is op.MAX_REPEAT and value[1] == 1:
            inner = sequence(value[2])
            return inner and inner | {""}
        return None

    def sequence(items) -> set[str] | None:
        strings = {""}
        for item in items:
            more = exact(*item)
            if more is None or len(more) * len(strings) > MAX_STRINGS:
                return None
            strings = {a + b for a, b in product(strings, more)}
        return strings

    strings = {""}
    for item in patterns.parse(pattern):
        more = exact(*item)
        if more is None or len(more) * len(strings) > MAX_STRINGS:
            flush(strings)
            strings = more if more is not None and len(more) <= MAX_STRINGS else {""}
        else:
            strings = {a + b for a, b in product(strings, more)}
    flush(strings)
    return clauses


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """One row per document key and trigram of the list that its text contains."""
    present = F.transform(F.array(F.lower("text")), lambda low: F.filter(
        F.array(*[F.lit(t) for t in trigrams]), lambda t: F.contains(low, t)))[0]
    return docs.select("key_id", "key_text", F.explode(present).alias("trigram")).distinct()


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Per document key, the indexed rules that its trigrams allow (``maybe``)."""
    terms = [(r.kind, len(q), c, a, t, len(alternative)) for r in rules if (q := trigram_query(r.pattern))
             for c, clause in enumerate(q) for a, alternative in enumerate(clause) for t in sorted(alternative)]
    names = ("kind", "n_clauses", "clause", "alternative", "trigram", "n_trigrams")
    table = docs.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(*[F.lit(v).alias(n) for n, v in zip(names, row)]) for row in terms])))
    key = ["key_id", "key_text"]
    return (postings(docs, sorted({t[4] for t in terms})).join(F.broadcast(table), "trigram")
            .groupBy(*key, "kind", "n_clauses", "clause", "alternative", "n_trigrams").agg(F.count("*").alias("n"))
            .filter("n = n_trigrams")
            .groupBy(*key, "kind", "n_clauses").agg(F.count_distinct("clause").alias("n")).filter("n = n_clauses")
            .groupBy(*key).agg(F.collect_set("kind").alias("maybe")))


def matches(text: Column, rule: Rule, place: int) -> Column:
    """Spans of a rule: leftmost non-overlapping matches, without those whose value is too short."""
    found = F.regexp_extract_all(text, F.lit(f"({rule.pattern})"), F.lit(1))
    between = F.split(text, rule.pattern, -1)
    value = lambda m: F.regexp_extract(m, f"({rule.pattern})", rule.value_group + 1 if rule.value_group else 1)
    pieces = F.zip_with(between, found, lambda gap, m: F.struct(F.length(gap).alias("gap"), m.alias("m")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>").alias("out"))

    def step(acc: Column, p: Column) -> Column:
        begin = acc["at"] + p["gap"]
        end = begin + F.coalesce(F.length(p["m"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        good = p["m"].isNotNull() & (F.length(value(p["m"])) >= rule.least)
        return F.struct(end.alias("at"), F.when(good, F.array_append(acc["out"], span)).otherwise(acc["out"]).alias("out"))

    return F.aggregate(pieces, start, step, lambda acc: acc["out"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Each row (as the struct ``doc``) with ``text`` (null: empty) and ``spans`` sorted by start, then rule order."""
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce("doc_id", F.lit(-2**63)).alias("key_id"), F.xxhash64("text").alias("key_text"))
    none = F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")
    spans = []
    for place, rule in enumerate(rules):
        wanted = F.col("text").rlike(rule.pattern)
        if trigram_query(rule.pattern):
            wanted = F.array_contains("maybe", rule.kind) & wanted
        spans.append(F.when(wanted, matches(F.col("text"), rule, place)).otherwise(none))
    return (rows.join(candidates(rows, rules), ["key_id", "key_text"], "left")
            .select("doc", "text", F.array_sort(F.concat(*spans)).alias("spans")))


def span_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The documents with every found span replaced by ``mask``; overlapping spans become one. ``n_chars`` follows."""
    text = F.col("text")

    def step(acc: Column, s: Column) -> Column:
        gap = F.when(s["start"] >= acc["at"], F.concat(
            F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mask))).otherwise("")
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.concat(acc["out"], gap).alias("out"))

    clean = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                        lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
    changed = find_secrets(docs).withColumn("clean", F.when(F.size("spans") > 0, clean).otherwise(F.col("doc.text")))
    values = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    types = dict(docs.dtypes)
    return changed.select(*[(values[c].cast(types[c]) if c in values else F.col("doc")[c]).alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """All spans of every document, with counts and a digest of those from the three basic rules."""
    base = F.filter("spans", lambda s: s["place"] < len(BASE_RULES))
    n = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return (find_secrets(read(spark, folder, "documents"))
            .select("doc.doc_id", *[n(r.kind) for r in BASE_RULES], F.sha2(span_text(base), 256).alias("base_sha256"),
                    span_text(F.col("spans")).alias("spans")))
