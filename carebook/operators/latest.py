"""First and last row per key.

``min_by``/``max_by`` over a struct ordering key aggregate partially on the map
side, so a key holding a large share of the rows costs one small partial row
per input partition instead of one huge task. Ties break on a row id, which
makes the choice independent of input order and partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_key(order: Sequence[str | Column]) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return F.struct(*cols) if len(cols) > 1 else cols[0]


def pick_row(keys: Sequence[str], order: Sequence[str | Column], values: Sequence[str],
             last: bool = False) -> list[Column]:
    """Aggregate expressions returning ``values`` of the first (or last) row by ``order``."""
    key = _order_key(order)
    picked = F.struct(*[F.col(v) for v in values])
    agg = F.max_by(picked, key) if last else F.min_by(picked, key)
    return [agg.alias("_picked")]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  values: Sequence[str], last: bool = False,
                  rename: dict[str, str] | None = None) -> DataFrame:
    """One row per key with ``values`` of the earliest (``last``: latest) row by ``order``."""
    rename = rename or {}
    out = df.groupBy(*keys).agg(*pick_row(keys, order, values, last))
    return out.select(*keys, *[F.col(f"_picked.{v}").alias(rename.get(v, v)) for v in values])


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                 values: Sequence[str], rename: dict[str, str] | None = None) -> DataFrame:
    return first_per_key(df, keys, order, values, last=True, rename=rename)
