"""The tree of hashes compared with a plain version that holds all documents."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tractlens.llm.manifest import (FIELDS, build_manifest, fold, leaf_digest, siblings)

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, leaf int, at int"


def hashed(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(fields):
    return hashed("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def plain_tree(leaves, run):
    """The last node over ordered leaves, and the siblings of each leaf on the way there."""
    nodes, proofs = leaves, [""] * len(leaves)
    places = list(range(len(leaves)))
    while len(nodes) > 1:
        for n, at in enumerate(places):
            first = at // run * run
            proofs[n] += "".join(nodes[first:at] + nodes[at + 1:first + run])
            places[n] = at // run
        nodes = [hashed("".join(nodes[i:i + run])) for i in range(0, len(nodes), run)]
    return nodes[0], proofs


def plain_manifest(rows, run):
    """(leaf, subroot, root, siblings) of all rows."""
    def place(row):
        return row[0] is not None, row[0] or 0, plain_leaf(row[:5])
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = []
    for lang in langs:
        leaves = [plain_leaf(r[:5]) for r in sorted((r for r in rows if r[2] == lang), key=place)]
        trees.append((leaves, *plain_tree(leaves, run)))
    root, tops = plain_tree([t[1] for t in trees], run)
    return sorted((leaf, subroot, root, proof + top) for (leaves, subroot, proofs), top
                  in zip(trees, tops) for leaf, proof in zip(leaves, proofs))


@pytest.mark.parametrize("run", [2, 8])
def test_manifest_equals_the_plain_version(spark, run):
    pick = random.Random(run)
    langs = [None, "", "en", "en", "en", "é", "z"]
    rows = [(i, pick.choice([None, "a", "12:b"]), pick.choice(langs), None if i % 9 == 0 else i,
             pick.choice([None, "", "Text É\n", f"text {i}"]), 1, 2) for i in range(150)]
    # Null and repeated ids, repeated rows, and a language with a single document.
    rows += [(None, None, None, None, None, 1, 2), (None, None, "en", 3, "x", 1, 2),
             (7, "b", "en", 1, "other", 1, 2), rows[7], rows[7], (900, "a", "one", 4, "Long" * 9999, 1, 2)]
    docs = spark.createDataFrame(rows, COLUMNS).repartition(5)
    got = build_manifest(docs, run=run).select("leaf", "subroot", "root",
                                               siblings(F.col("path")).alias("proof"),
                                               fold(F.col("leaf"), F.col("path")).alias("folded"))
    got = got.collect()
    assert sorted(tuple(r)[:4] for r in got) == plain_manifest(rows, run)
    assert all(r["folded"] == r["root"] for r in got)


def test_a_changed_document_leads_elsewhere(spark):
    docs = spark.createDataFrame([(i, "a", "en", 1, f"Text {i}", 1, 2) for i in range(20)], COLUMNS)
    changed = docs.withColumn("later", leaf_digest(*(
        F.when(F.col("doc_id") == 5, F.lower("text")).otherwise(F.col("text")) if c == "text"
        else F.col(c) for c in FIELDS)))
    got = build_manifest(changed, keep=("doc_id", "later"))
    bad = got.where(fold(F.col("row.later"), F.col("path")) != F.col("root"))
    assert [r["doc_id"] for r in bad.select("row.doc_id").collect()] == [5]


def test_one_document_or_none(spark):
    one = spark.createDataFrame([(1, "a", "en", 1, "x", 1, 2)], COLUMNS)
    row = build_manifest(one).first()
    assert row["leaf"] == row["subroot"] == row["root"] and row["path"] == []
    assert build_manifest(one.limit(0)).count() == 0
