"""Quality rules as a ledger: measure each document once, keep one bit per failed rule.

``ledger`` evaluates every rule once and stores the measurements with a bitmask
of failures. A policy is a named, versioned set of rules; applying one, or
asking what each rule alone removes, is bit arithmetic on the ledger and reads
no text again.

Words are runs of characters other than space and tab to carriage return. A
null text counts as empty: it has no words and fails ``too_short``. Repeated
rows each get their own ledger row. Texts are measured whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carebook.llm.shared import read

SPACE = r"[ \t\n\x0B\f\r]+"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8


def rules() -> dict[str, Column]:
    """Failure condition of every rule over the ledger's measurements.

    The place in this list is the bit position; new rules go to the end so stored ledgers stay readable.
    """
    words, chars = F.col("n_words"), F.col("word_chars")
    return {
        "too_short": words < 20,
        "repeated_words": 100 * F.col("n_repeat_words") > 30 * words,
        "symbols": 100 * F.col("n_symbols") > 20 * words,
        "repeated_lines": (F.col("n_dup_lines") > 3) & (100 * F.col("n_dup_lines") > 30 * F.col("n_lines")),
        "word_length": (chars < 2 * words) | (chars > 20 * words),
        "shouting": 100 * F.col("n_marks") > 30 * words,
    }


# Versioned policies: a document is rejected if it fails any of the policy's rules.
POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": ("too_short", "repeated_words"),
    "strict-1": ("too_short", "repeated_words", "symbols", "repeated_lines", "word_length", "shouting"),
}


def mask_of(names: tuple[str, ...] | list[str]) -> int:
    order = list(rules())
    return sum(1 << order.index(n) for n in names)


def repeated_words(hashes: Column) -> Column:
    """How many words lie in runs of eight words that occur at least twice, the first one included.

    ``hashes`` has one value per word. Run hashes are built by doubling: pairs,
    then fours, then eights. Texts without a repeated run stop after one distinct count.
    """
    def paired(h: Column, step: int) -> Column:
        return F.zip_with(F.slice(h, 1, F.greatest(F.size(h) - step, F.lit(0))),
                          F.slice(h, step + 1, F.greatest(F.size(h) - step, F.lit(0))), lambda a, b: F.xxhash64(a, b))

    def with_value(value: Column, body) -> Column:
        # binds an expression to a lambda variable, so it is computed once however often it is used
        return F.transform(F.array(value), body)[0]

    def covered(runs: Column) -> Column:
        ordered = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(o: Column) -> Column:
            same = lambda x, i, d: F.coalesce(F.get(o, i + d)["h"] == x["h"], F.lit(False))
            return F.array_sort(F.transform(F.filter(o, lambda x, i: same(x, i, 1) | same(x, i, -1)), lambda x: x["i"]))

        def total(s: Column) -> Column:
            gaps = F.transform(s, lambda x, i: F.least(F.coalesce(F.get(s, i + 1) - x, F.lit(REPEAT_WINDOW)),
                                                       F.lit(REPEAT_WINDOW)))
            return F.aggregate(gaps, F.lit(0).cast("long"), lambda a, g: a + g)

        return with_value(ordered, lambda o: with_value(starts(o), total))

    twos = with_value(hashes, lambda h: paired(h, 1))
    eights = with_value(twos, lambda two: with_value(paired(two, 2), lambda four: paired(four, 4)))
    return with_value(eights, lambda runs: F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0).cast("long"))
                      .otherwise(covered(runs)))


def count_of(text: Column, chars: str) -> Column:
    """How many of the given ASCII characters a text has: the bytes it loses without them."""
    rest = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), chars, text)
    return (F.octet_length(text) - F.octet_length(rest)).cast("long")


def measurements(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"),
                       F.filter(F.split(text, SPACE), lambda w: w != "").alias("words"))
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t\n\x0B\f\r]"))
    distinct_lines = F.transform(F.array(lines), lambda x: F.struct(
        F.size(x).cast("long").alias("n"), F.size(F.array_distinct(x)).cast("long").alias("d")))[0]
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    return (rows.select("doc_id", F.size("words").cast("long").alias("n_words"),
                        (F.length(text) - count_of(text, SPACES)).alias("word_chars"),
                        count_of(text, SYMBOLS).alias("n_symbols"),
                        count_of(text, "!").alias("n_marks"),
                        distinct_lines.alias("lines"), repeated_words(hashes).alias("n_repeat_words"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", (F.col("lines.n") - F.col("lines.d")).alias("n_dup_lines"),
                    "n_repeat_words", F.col("lines.n").alias("n_lines"), "n_marks"))


def ledger(docs: DataFrame) -> DataFrame:
    """Measurements of every document and ``failed``, the bitmask of the rules it fails."""
    bits = [F.when(F.coalesce(rule, F.lit(False)), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(rules().values())]
    return measurements(docs).withColumn("failed", reduce(lambda a, b: a.bitwiseOR(b), bits).cast("long"))


def passes(policy: str) -> Column:
    return F.col("failed").bitwiseAND(F.lit(mask_of(POLICIES[policy]))) == 0


def ablations(ledger_rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents it fails, and those that only this rule rejects."""
    names = POLICIES[policy]
    failed = F.col("failed").bitwiseAND(F.lit(mask_of(names)))
    counts = ledger_rows.groupBy(failed.alias("failed")).agg(F.count("*").alias("n"))
    rule = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(mask_of([n])).alias("bit")) for n in names]))
    return (counts.select("failed", "n", rule.alias("r")).groupBy("r.rule")
            .agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger of all documents with the verdicts of the base and the strict policy."""
    return (ledger(read(spark, folder, "documents"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    (~passes("base-1")).alias("base_failed"), passes("strict-1").alias("kept"),
                    F.col("failed").alias("failed_rules")))
