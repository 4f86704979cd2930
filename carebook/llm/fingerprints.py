"""Document fingerprints that add up: a multiset hash over paragraphs.

A text's fingerprint is the sum of one wide vector per paragraph (the pieces
between line breaks), so it does not depend on paragraph order, and inserting or
deleting a paragraph is an addition or a subtraction (``combine``). The vector
has two blocks:

* identity: 16 lanes modulo 2**64 drawn from a cryptographic hash of the whole
  paragraph. Texts with the same paragraphs, and practically no others, agree here.
* likeness: 256 lanes modulo 2**16 in which every run of up to three words of
  the paragraph adds or subtracts one. The cosine of two such blocks estimates
  the share of word runs that the texts have in common.

A null text counts as empty; an empty text has one empty paragraph. Very long
texts are hashed whole.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

IDENTITY_LANES, LIKENESS_LANES, RUN_WORDS = 16, 256, 3
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers["up"]) < n:
        size = 1 << (n - 1).bit_length()
        for name, base in (("up", _ODD), ("down", _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slice_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[start:end]`` for many slices of one byte array, without a loop."""
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_run_lanes(text: bytes) -> np.ndarray:
    """The likeness block of one text, summed over its paragraphs."""
    lanes = np.zeros(LIKENESS_LANES, np.int64)
    data = np.frombuffer(text, np.uint8)
    inside = np.concatenate(([False], data > 32, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if len(starts):
        paragraph = np.searchsorted(np.flatnonzero(data == 10), starts)
        last_of_paragraph = np.searchsorted(paragraph, paragraph, side="right") - 1
        last = np.minimum(np.arange(len(starts)) + RUN_WORDS - 1, last_of_paragraph)
        h = slice_hashes(data, starts, ends[last])
        lane, sign = (h % np.uint64(LIKENESS_LANES)).astype(np.int64), (h >> np.uint64(63)).astype(bool)
        lanes += np.bincount(lane[sign], minlength=LIKENESS_LANES) - np.bincount(lane[~sign], minlength=LIKENESS_LANES)
    return lanes


def fingerprint_text(text: str | None) -> str:
    data = (text or "").encode("utf-8", "surrogatepass")
    identity = np.zeros(IDENTITY_LANES, np.uint64)
    for paragraph in data.split(b"\n"):
        identity += np.frombuffer(hashlib.shake_128(paragraph).digest(8 * IDENTITY_LANES), "<u8")
    return _pack(identity, word_run_lanes(data))


def _pack(identity: np.ndarray, likeness: np.ndarray) -> str:
    block = identity.astype("<u8").tobytes() + (likeness & 0xFFFF).astype("<u2").tobytes()
    return base64.b64encode(block).decode("ascii")


def _unpack(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    block = base64.b64decode(fingerprint)
    return np.frombuffer(block[:8 * IDENTITY_LANES], "<u8"), np.frombuffer(block[8 * IDENTITY_LANES:], "<i2")


def combine(a: str, b: str, sign: int = 1) -> str:
    """The fingerprint of both multisets of paragraphs together, or with ``sign=-1`` of a's without b's."""
    (ia, la), (ib, lb) = _unpack(a), _unpack(b)
    return _pack(ia + ib if sign > 0 else ia - ib, la.astype(np.int64) + sign * lb.astype(np.int64))


def likeness_of(a: str, b: str) -> float:
    """0 to 1: equal fingerprints give 1; otherwise the cosine of the likeness blocks, 0 if negative."""
    if a == b:
        return 1.0
    x, y = _unpack(a)[1].astype(float), _unpack(b)[1].astype(float)
    norm = np.sqrt((x @ x) * (y @ y))
    return float(min(1.0, max(0.0, x @ y / norm))) if norm else 0.0


@F.pandas_udf(T.StringType())
def fingerprint(text: pd.Series) -> pd.Series:
    return text.map(fingerprint_text, na_action=None)


@F.pandas_udf(T.DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([likeness_of(x, y) for x, y in zip(a, b)], dtype="float64")


@F.pandas_udf(T.StringType())
def without(whole: pd.Series, part: pd.Series) -> pd.Series:
    """Fingerprints after deleting paragraphs whose own fingerprint is ``part``."""
    return pd.Series([combine(x, y, -1) for x, y in zip(whole, part)], dtype=object)
