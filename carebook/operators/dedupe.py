"""Adjacent-duplicate removal in a per-key ordered walk.

An obs is dropped when it equals the previously kept one on its comparison
columns. A dropped row equals the kept row before it, so comparing with the
immediate predecessor gives the same answer as comparing with the last kept
row; that turns the walk into one ``lag``. Rows that must stay (``keep``)
always stay and become the new reference, which the same ``lag`` covers.

When the comparison includes a calendar day, equal neighbours always share
that day, so the window is partitioned by (key, day): a key with a very long
history is split into many small window partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def drop_adjacent_duplicates(df: DataFrame, partition: Sequence[str | Column], order: Sequence[Column],
                             compare: Sequence[str], keep: Column | None = None,
                             first_flag: str | None = None) -> DataFrame:
    """Remove rows equal (null-safe) on ``compare`` to the previous row of their partition.

    ``first_flag`` names a boolean column; a row whose predecessor carries it
    is compared with nothing (used when earlier rows were skipped by an offset).
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    same = F.lit(True)
    for c in compare:
        same = same & F.lag(F.col(c)).over(w).eqNullSafe(F.col(c))
    has_prev = F.lag(F.lit(1)).over(w).isNotNull()
    if first_flag is not None:
        has_prev = has_prev & ~F.coalesce(F.lag(F.col(first_flag)).over(w), F.lit(False))
    dup = has_prev & same
    if keep is not None:
        dup = dup & ~keep
    return df.withColumn("_dup", dup).filter(~F.col("_dup")).drop("_dup")
