"""Coded answers to named flags.

A code-to-bitmask lookup turns each matching row into an integer mask, and a
``bit_or`` aggregate combines the rows of a key. Both are built-in, so the
aggregation is partial on the map side and stays in generated code.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def code_masks(flags: Mapping[str, Sequence[int]], extra: Mapping[int, int] | None = None) -> dict[int, int]:
    """Map each code to the OR of the bits of every flag listing it (bit i = flag i)."""
    masks: dict[int, int] = {}
    for i, codes in enumerate(flags.values()):
        for c in codes:
            masks[c] = masks.get(c, 0) | (1 << i)
    for c, bits in (extra or {}).items():
        masks[c] = masks.get(c, 0) | bits
    return masks


def mask_of(code: Column, masks: Mapping[int, int]) -> Column:
    """The bitmask of a code, null for codes that set no flag."""
    lookup = F.create_map(*[x for c, m in sorted(masks.items()) for x in (F.lit(c), F.lit(m).cast("long"))])
    return F.try_element_at(lookup, code)


def flag_columns(mask: Column, names: Sequence[str]) -> list[Column]:
    """0/1 integer columns, one per flag name, read from a combined mask."""
    return [F.shiftright(mask, i).bitwiseAND(1).cast("int").alias(n) for i, n in enumerate(names)]


def combine_masks(df: DataFrame, keys: Sequence[str], mask_col: str, carry: Sequence[str] = ()) -> DataFrame:
    """Per key, the OR of the row masks; ``carry`` columns are constant per key."""
    return df.groupBy(*keys).agg(F.bit_or(mask_col).alias(mask_col),
                                 *[F.any_value(c).alias(c) for c in carry])
