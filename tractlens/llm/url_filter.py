"""URL rules with wildcards, all matched at once by a bit-parallel automaton.

Every character of every rule is one bit of a row of 64-bit words. Reading a
URL character moves all bits one place on and keeps those whose rule character
agrees (Shift-And), so the cost of a URL does not depend on which rules fit.
A task runs many URLs side by side.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for URLs that fit a pattern.

    ``host`` fits that host and its subdomains, ``path`` every path that starts
    so. In either, ``*`` stands for any characters; in a host, for none but its own.
    """

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule(ALLOW, "org", "/"), UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"), UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
# Pages that hold no prose of their own; they decide where no rule above fits.
PAGE_GLOBS = tuple(UrlRule(BLOCK, "*", path) for path in (
    "/*login", "/*signup", "/*cart/", "/*checkout", "/*search/", "/*/feed", "/wp-admin/",
    "/*.xml", "/*.json", "/*.zip", "/*.pdf"))

OTHER = 128  # the class of all characters that no rule names and that are beyond ASCII
SLICE_CELLS = 1 << 24  # characters that are laid out side by side at a time


class RuleAutomaton:
    """The rules' characters as bits, and masks of the bits that each character keeps."""

    def __init__(self, rules: tuple[UrlRule, ...]):
        steps: list[tuple[str, bool, bool]] = []  # character, in host, first of its rule
        self.ends = []
        for rule in rules:
            for text in (rule.host + rule.path, "*." + rule.host + rule.path):
                host_size = len(text) - len(rule.path)
                steps += [(c, i < host_size, i == 0) for i, c in enumerate(text)]
                self.ends.append(len(steps) - 1)
        # Characters beyond ASCII that rules name get classes after OTHER.
        self.named = np.array(sorted({ord(c) for c, _, _ in steps if ord(c) >= OTHER}), np.uint32)
        classes = OTHER + 1 + len(self.named)
        self.width = len(steps) // 64 + 1
        self.keep = np.zeros((classes, self.width), np.uint64)
        self.stay = np.zeros((classes, self.width), np.uint64)
        self.free = np.zeros(self.width, np.uint64)  # a wildcard may also stand for nothing
        self.first = np.zeros(self.width, np.uint64)
        for at, (char, in_host, first) in enumerate(steps):
            word, bit = at // 64, np.uint64(1 << at % 64)
            if first:
                self.first[word] |= bit
            if char == "*":
                self.free[word] |= bit
                chars = [c for c in range(classes) if not (in_host and c == ord("/"))]
                self.stay[chars, word] |= bit
            else:
                self.keep[self._classes(char)[0], word] |= bit

    def _classes(self, text: str) -> np.ndarray:
        """The class of each character: an ASCII one stands for itself."""
        codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        out = np.minimum(codes, OTHER).astype(np.uint16)
        if len(self.named) and (out == OTHER).any():
            at = np.minimum(np.searchsorted(self.named, codes), len(self.named) - 1)
            known = self.named[at] == codes
            out[known] = OTHER + 1 + at[known]
        return out

    @staticmethod
    def _shift(bits: np.ndarray) -> np.ndarray:
        out = bits << np.uint64(1)
        out[:, 1:] |= bits[:, :-1] >> np.uint64(63)
        return out

    def _skip(self, ready: np.ndarray, active: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Enter every wildcard that can be next, and what follows it."""
        while True:
            entered = ready & self.free & ~active
            if not entered.any():
                return ready, active
            active = active | entered
            ready = ready | (self._shift(entered) & ~self.first)

    def fits(self, urls: list[str]) -> np.ndarray:
        """For each URL and rule: whether the URL starts with what the rule says.

        URLs of like length go side by side, so many that their characters fit a
        bounded table. A longer URL is a table of its own.
        """
        found = np.zeros((len(urls), len(self.ends) // 2), bool)
        order = sorted(range(len(urls)), key=lambda i: -len(urls[i]))
        start = 0
        while start < len(order):
            some = order[start:start + max(1, SLICE_CELLS // max(1, len(urls[order[start]])))]
            found[some] = self._fits_side_by_side([urls[i] for i in some])
            start += len(some)
        return found

    def _fits_side_by_side(self, urls: list[str]) -> np.ndarray:
        """``fits`` for URLs sorted from the longest down."""
        lengths = np.array([len(u) for u in urls])
        grid = np.zeros((lengths[0], len(urls)), np.uint16)
        for column, url in enumerate(urls):
            grid[:len(url), column] = self._classes(url)
        done = np.zeros((len(urls), self.width), np.uint64)
        active = np.zeros_like(done)
        ready = np.broadcast_to(self.first, done.shape)
        ready, active = self._skip(ready, active)
        done |= active
        for at, row in enumerate(grid):
            n = int(np.searchsorted(-lengths, -at, "left"))  # the URLs that go on
            char = row[:n]
            active = (ready[:n] & self.keep[char]) | (active[:n] & self.stay[char])
            ready = self._shift(active) & ~self.first
            ready, active = self._skip(ready, active)
            done[:n] |= active
        ends = np.array(self.ends)
        found = (done[:, ends // 64] >> (ends % 64).astype(np.uint64) & np.uint64(1)).astype(bool)
        return found[:, ::2] | found[:, 1::2]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substring(
        url, F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    host = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def judge_urls(pages: DataFrame, url: str = "url", rules: tuple[UrlRule, ...] = RULES,
               globs: tuple[UrlRule, ...] = PAGE_GLOBS) -> DataFrame:
    """Allow or block every URL.

    Returns one row per input row: ``row`` (a struct of the input's columns),
    ``host``, ``path``, ``rule`` (the longest of ``rules`` that fits, else
    null) and ``verdict``: that rule's, else that of the longest of ``globs``
    that fits, else allow. Null URLs and those without ``://`` fit no rule.
    Repeated rows are judged alike, and no rows give no rows.
    """
    ranked = sorted(rules, key=lambda r: -len(r.name)) + sorted(globs, key=lambda r: -len(r.name))
    automaton = RuleAutomaton(tuple(ranked))
    verdicts = np.array([r.verdict for r in ranked] + [ALLOW], object)
    names = np.array([r.name for r in ranked[:len(rules)]] + [None] * (len(globs) + 1), object)

    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        fits = automaton.fits((hosts + paths).tolist()) & (hosts != "").to_numpy()[:, None]
        first = np.where(fits.any(axis=1), fits.argmax(axis=1), len(ranked))
        return pd.DataFrame({"rule": names[first], "verdict": verdicts[first]})

    judged = F.pandas_udf(judge, "rule string, verdict string")
    host, path = host_and_path(F.col(f"row.`{url}`"))
    return (pages.select(F.struct("*").alias("row"))
            .select("row", host.alias("host"), path.alias("path"))
            .withColumn("judged", judged("host", "path"))
            .select("row", "host", "path", "judged.rule", "judged.verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for the URL of every page of the folder."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("row.page_id", "host", "path", "rule", "verdict")
