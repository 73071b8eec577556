"""Fingerprints of documents that tell how much of one text stands, in order, in another.

A text is taken as its runs of characters, each numbered by how often the same
run occurred before, so that no two are the same. Their hashes lie on a circle.
From each of some fixed points on it, the next few runs are chosen, as the least
in an order of their own, and put back into the order of the text; the hash of
that sequence is one part of the fingerprint. Two texts agree in a part if they
share the chosen runs in the same order, so the share of equal parts falls with
their edit distance, also when only the order changes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = 8
CHOSEN = 2
PARTS = 128
PART_DIGITS = 4

# The points on the circle of 32-bit hashes, each with a zero place behind it.
POINTS = np.random.default_rng(12).integers(0, 1 << 32, PARTS, np.uint64) << np.uint64(32)


def mixed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers with every bit spread over the others."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x = (x ^ x >> np.uint64(33)) * np.uint64(factor)
    return x ^ x >> np.uint64(33)


def run_hashes(text: str, length: int) -> np.ndarray:
    """A hash for every run of ``length`` characters; a shorter text is one run."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if len(codes) == 0:
        return np.zeros(0, np.uint64)
    hashes, factor = codes.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15
    length, done = min(length, len(codes)), 1
    while done < length:  # runs of twice the length, or as much longer as is needed
        step = min(done, length - done)
        hashes = hashes[:-step] * np.uint64(pow(factor, step, 1 << 64)) + hashes[step:]
        done += step
    return mixed(hashes)


def numbered_runs(hashes: np.ndarray) -> np.ndarray:
    """Hashes of the runs in which every repeated run also counts those before it."""
    bits = np.uint64(len(hashes).bit_length())
    # Sorted by hash and then by place, equal runs stand side by side in text order.
    order = np.sort(hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64))
    groups = order >> bits
    again = np.flatnonzero(groups[1:] == groups[:-1]) + 1
    if len(again):
        starts = np.flatnonzero(np.diff(again, prepend=-1) != 1)
        before = np.arange(len(again)) - np.repeat(starts, np.diff(starts, append=len(again))) + 1
        places = (order[again] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        hashes = hashes.copy()
        hashes[places] = mixed(hashes[places] + before.astype(np.uint64))
    return hashes


def fingerprint(text: str, run: int = RUN, chosen: int = CHOSEN) -> str:
    """The fingerprint of one text, ``PART_DIGITS`` hexadecimal digits for each part."""
    hashes = run_hashes(text, run)
    part = np.arange(PARTS, dtype=np.uint64)
    if len(hashes):
        places = np.arange(len(hashes), dtype=np.uint64)
        circle = np.sort(numbered_runs(hashes) >> np.uint64(32) << np.uint64(32) | places)
        steps = np.arange(min(chosen, len(hashes)))[:, None]
        nearest = circle[(np.searchsorted(circle, POINTS) + steps) % len(circle)]
        for place in np.sort(nearest & np.uint64(0xFFFFFFFF), axis=0).astype(np.int64):
            part = mixed(part * np.uint64(31) + hashes[place])
    return part.astype(">u8").view(">u2")[::4].tobytes().hex()


def order_fingerprint(text: Column, run: int = RUN, chosen: int = CHOSEN) -> Column:
    """The fingerprint of a text; null counts as empty, and all empty texts have the same."""
    def of_batch(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint(t or "", run, chosen))
    return F.pandas_udf(of_batch, "string")(text)


def likeness(a: Column, b: Column) -> Column:
    """Share of the parts, from 0 to 1, in which two fingerprints agree."""
    def part(digits: Column, n: Column) -> Column:  # in binary, a place is found at once
        return F.substring(digits.cast("binary"), n * PART_DIGITS + 1, F.lit(PART_DIGITS))
    same = F.filter(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda n: part(a, n) == part(b, n))
    return F.when(a.isNotNull() & b.isNotNull(), F.size(same) / PARTS)


def fingerprint_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The columns of each document in a struct ``row``, and its ``fingerprint``.

    Whole texts count. Null and empty texts share one fingerprint, and so do
    any two equal texts.
    """
    return docs.select(F.struct("*").alias("row"),
                       order_fingerprint(F.col(text)).alias("fingerprint"))
