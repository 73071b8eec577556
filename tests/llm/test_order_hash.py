"""Fingerprints compared with a plain version, and their likeness with edit distances."""

import random

import numpy as np
from pyspark.sql import functions as F

from tractlens.llm.order_hash import (PARTS, POINTS, fingerprint, fingerprint_documents, likeness,
                                      mixed, numbered_runs, run_hashes)


def share(a, b):
    return sum(a[i:i + 4] == b[i:i + 4] for i in range(0, 4 * PARTS, 4)) / PARTS


def plain_fingerprint(text, run, chosen):
    """The same choice made run by run, with Python's own sorting."""
    run = min(run, len(text))
    runs = [text[i:i + run] for i in range(len(text) - run + 1)] if text else []
    hash_of = dict(zip(runs, run_hashes(text, run).tolist()))
    seen, numbers = {}, []
    for r in runs:
        seen[r] = seen.get(r, -1) + 1
        own = np.array([hash_of[r] + seen[r]], np.uint64)
        numbers.append(int((mixed(own) if seen[r] else own)[0]) >> 32)
    parts = []
    for n, point in enumerate(POINTS.tolist()):
        nearest = sorted(range(len(runs)), key=lambda i: ((numbers[i] - (point >> 32)) % 2**32, i))
        part = np.array([n], np.uint64)
        for i in sorted(nearest[:chosen]):
            part = mixed(part * np.uint64(31) + np.array([hash_of[runs[i]]], np.uint64))
        parts.append(f"{int(part[0]) >> 48:04x}")
    return "".join(parts)


def test_fingerprints_equal_the_plain_version():
    pick = random.Random(3)
    texts = ["", "a", "ab", "abcabcabcabc", "x" * 50, "日本語🎉é" * 3]
    texts += ["".join(pick.choices("abé ", k=pick.randint(1, 90))) for _ in range(40)]
    for text in texts:
        for run, chosen in ((1, 1), (3, 2), (8, 3)):
            assert fingerprint(text, run, chosen) == plain_fingerprint(text, run, chosen), text


def test_repeated_runs_differ_from_each_other():
    assert len(set(numbered_runs(run_hashes("la " * 400, 8)).tolist())) == 3 * 400 - 7


def test_likeness_falls_with_edits_and_with_changed_order():
    pick = random.Random(6)
    words = ["".join(pick.choices("abcdefghij", k=6)) for _ in range(600)]
    text = fingerprint(" ".join(words))

    def edited(n):
        other = list(words)
        for i in pick.sample(range(len(words)), n):
            other[i] = "changed"
        return share(text, fingerprint(" ".join(other)))

    few, more, most = edited(6), edited(60), edited(400)
    assert 1 > few > more > most
    # The same words and nearly the same runs, but in another order.
    moved = share(text, fingerprint(" ".join(words[300:] + words[:300])))
    assert 0.3 < moved < 0.7
    assert share(text, fingerprint(" ".join(words[::-1]))) < 0.1


def test_documents_of_all_kinds_get_a_fingerprint(odd_docs, no_docs):
    rows = fingerprint_documents(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    prints = {}
    for r in rows:
        assert r["fingerprint"] == prints.setdefault(r["row"]["text"] or "", r["fingerprint"])
        assert len(r["fingerprint"]) == 4 * PARTS
    assert fingerprint_documents(no_docs).count() == 0


def test_likeness_column_equals_the_share_of_parts(spark):
    texts = ["one text of words", "one text of other words", "", None]
    rows = spark.createDataFrame([(t and fingerprint(t), fingerprint(texts[0])) for t in texts],
                                 "a string, b string")
    got = [r[0] for r in rows.select(likeness(F.col("a"), F.col("b"))).collect()]
    assert got[:2] == [share(fingerprint(t), fingerprint(texts[0])) for t in texts[:2]]
    assert got[0] == 1 and got[3] is None
