"""Dense 1-based numbering of rows within groups, by a total order.

``number_rows`` is a window ``row_number``; the whole group sits in one task.
``number_rows_split`` gives the same numbers when a group may be very large
(one facility or one person holding a large share of all rows): the order's
leading part defines buckets (a day, a month), rows are numbered within
(group, bucket) windows, and each bucket's offset is the running total of the
bucket sizes before it, computed over a small per-bucket count table. Each
window task then holds one bucket, not one group.

``number_rows_ranged`` needs no buckets: rows are dealt by ranges of the order
itself, so any sort works and no group sits in one task.

The order must be total (end it with a unique id) so numbers do not depend
on input order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carebook.session import materialize


def number_rows(df: DataFrame, partition: Sequence[str | Column], order: Sequence[Column],
                name: str = "row_no") -> DataFrame:
    """Add ``name``: the 1-based position of each row within its partition."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def number_rows_split(df: DataFrame, partition: Sequence[str], buckets: Sequence[tuple[str, Column, Column]],
                      order: Sequence[Column], name: str = "row_no") -> DataFrame:
    """``number_rows`` computed bucket by bucket.

    ``buckets`` lists ``(column name, expression, sort order of the column)``;
    the bucket sort orders must be the leading part of ``order``, so that
    every row of an earlier bucket precedes every row of a later one.
    """
    names = [b[0] for b in buckets]
    tagged = df.select("*", *[expr.alias(n) for n, expr, _ in buckets])
    counts = tagged.groupBy(*partition, *names).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*partition).orderBy(*[o for _, _, o in buckets]).rowsBetween(
        Window.unboundedPreceding, -1)
    keys = [*partition, *names]
    offsets = counts.select(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(keys)],
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = Window.partitionBy(*partition, *names).orderBy(*order)
    numbered = tagged.withColumn("_local", F.row_number().over(local))
    cond = None
    for i, c in enumerate(keys):
        eq = F.col(c).eqNullSafe(F.col(f"_o{i}"))
        cond = eq if cond is None else cond & eq
    joined = numbered.join(offsets, cond, "inner")
    return joined.select(*[F.col(c) for c in df.columns],
                         (F.col("_off") + F.col("_local")).cast("int").alias(name))


def number_rows_ranged(df: DataFrame, partition: Sequence[str], order: Sequence[Column], name: str = "row_no") -> DataFrame:
    """``number_rows`` for any order, range by range.

    Spark deals the rows by ranges of (partition, order); each range is numbered alone, after the rows of
    its group in earlier ranges. The dealt rows are kept, since another sample would draw other ranges.
    """
    dealt = materialize(df.repartitionByRange(*[F.col(c).asc() for c in partition], *order)
                        .withColumn("_range", F.spark_partition_id()))
    sizes = dealt.groupBy(*partition, "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*partition).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*partition, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.row_number().over(Window.partitionBy(*partition, "_range").orderBy(*order))
    return (dealt.withColumn("_local", local).join(offsets, [*partition, "_range"])
            .select(*df.columns, (F.col("_off") + F.col("_local")).cast("int").alias(name)))
