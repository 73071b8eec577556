"""Mixes documents so that each source gives a set number of words.

Sources share a budget by weight, none more than it can give. Within a source
the documents are counted by their exact length. Every range of lengths gives
its proportional share of documents, and a bounded knapsack over the lengths
that are left fills what remains of the budget to the word where it can. Which
documents of a length are taken depends on a seeded hash alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractlens.llm.common import free_names, small_or_not, stored, words

WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_COPIES = 2
SEED = 7
# The knapsack's table has at most about twice so many places, whatever the longest text.
MAX_FREE_WORDS = 200_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   budget_share: float = BUDGET_SHARE,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from ``source`` and ``size`` of all documents.

    The weights go to the sources in code point order, again and again, null
    last. With sources sorted by what they can give per weight, every split
    into full and other ones yields a rate per weight; the right one is the
    largest. The window holds one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
                          .cast("int"))
    rows = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", weight).withColumn("most", max_copies * F.col("source_size")))
    by_room = Window.orderBy(F.col("most") / F.col("weight"), "weight", "source")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    rate = ((budget_share * F.sum("source_size").over(everything)
             - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(onward))
    return (rows.withColumn("rate", rate)
            .withColumn("rate", F.max("rate").over(everything))
            .select("source", "source_size",
                    F.least(F.col("most").cast("double"), F.col("rate") * F.col("weight"))
                    .alias("target")))


def shares(sizes: np.ndarray, counts: np.ndarray, words: int) -> np.ndarray:
    """How many documents of each size make up a proportional share of ``words``.

    Running totals from the longest down, each rounded down, stay below
    ``words`` by less than the longest document.
    """
    total = int((sizes * counts).sum())
    taken, up_to, before = np.zeros(len(sizes), np.int64), 0, 0
    for i in np.argsort(-sizes, kind="stable"):
        up_to += int(counts[i])
        taken[i] = up_to * words // total - before
        before += int(taken[i])
    return taken


def fill_roughly(sizes: np.ndarray, counts: np.ndarray, taken: np.ndarray, rest: int,
                 free: int) -> int:
    """Take documents from the longest down until at most ``2 * free`` words are left to fill.

    Returns the words left. More are left only if no other document fits in them.
    """
    # Once none fits beside ``free`` words, all documents left are longer than
    # half of the rest, and the longest that fits is taken.
    for spare in (free, 0):
        for i in np.argsort(-sizes, kind="stable"):
            if rest <= 2 * free:
                return rest
            if 0 < sizes[i] <= rest - spare:
                more = min(int(counts[i] - taken[i]), (rest - spare) // int(sizes[i]))
                taken[i] += more
                rest -= more * int(sizes[i])
    return rest


def fill_rest(sizes: np.ndarray, counts: np.ndarray, taken: np.ndarray, budget: int,
              free: int) -> np.ndarray:
    """``taken`` with more documents, close to the budget from below.

    At most ``2 * free`` words are filled as closely as the documents left allow.
    """
    rest = fill_roughly(sizes, counts, taken, budget - int((sizes * taken).sum()), free)
    if not ((sizes > 0) & (sizes <= rest) & (taken < counts)).any():
        return taken
    # reached[r]: the last size in a choice of documents that holds r words.
    reached = np.full(rest + 1, -1, np.int64)
    reached[0] = len(sizes)
    for i in np.random.default_rng(SEED).permutation(len(sizes)):
        size, front = int(sizes[i]), reached >= 0
        if reached[rest] >= 0 or not 0 < size <= rest:
            continue
        for _ in range(min(int(counts[i] - taken[i]), rest // size)):
            new = np.zeros(rest + 1, bool)
            new[size:] = front[:-size] & (reached[size:] < 0)
            if not new.any():
                break
            reached[new] = i
            front = new
    at = int(np.flatnonzero(reached >= 0)[-1])
    while at:
        i = reached[at]
        taken[i] += 1
        at -= int(sizes[i])
    return taken


def fill_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their sizes add up to the budget.

    Comes as close from below as the sizes allow, in a source of many words as
    the documents left by the shares allow. ``budget`` is at most what all
    documents hold together.
    """
    total = int((sizes * counts).sum())
    if not total:
        return np.zeros(len(sizes), np.int64)
    free, best, least = min(int(sizes.max()), MAX_FREE_WORDS // 2), None, budget + 1
    while least:
        taken = fill_rest(sizes, counts, shares(sizes, counts, max(budget - free, 0)), budget,
                          free)
        left = budget - int((sizes * taken).sum())
        if left < least:
            best, least = taken, left
        if free >= budget or 2 * free > MAX_FREE_WORDS:
            break
        free *= 2
    return best


def seeded_hash(doc_id: Column, text: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), doc_id, F.xxhash64(text))


def hash_limits(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """For each source and size with some documents taken, the hash of the last one.

    A length may hold a large part of all documents, so the place of the limit
    is found from counts by the hash's leading bits first, and only the
    documents of one such slice are put in order.
    """
    key = ["source", "size"]
    wanted = plan.where("extra > 0").select(
        F.col("source").alias("of_source"), F.col("size").alias("of_size"), "extra")
    same = F.col("source").eqNullSafe(F.col("of_source")) & (F.col("size") == F.col("of_size"))
    rows = rows.withColumn("slice", F.shiftright("hash", 52))
    running = Window.partitionBy(*key).orderBy("slice")
    slices = (rows.groupBy(*key, "slice").agg(F.count("*").alias("n"))
              .withColumn("up_to", F.sum("n").over(running)).join(wanted, same)
              .where("up_to - n < extra and extra <= up_to")
              .select("of_source", "of_size", F.col("slice").alias("of_slice"),
                      (F.col("extra") - F.col("up_to") + F.col("n")).alias("place")))
    place = F.row_number().over(Window.partitionBy(*key).orderBy("hash"))
    return (rows.join(slices, same & (F.col("slice") == F.col("of_slice")))
            .withColumn("at", place).where("at = place")
            .select(*key, F.col("hash").alias("last_hash")))


def mix_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  source: str = "source", weights: tuple[int, ...] = WEIGHTS,
                  budget_share: float = BUDGET_SHARE, max_copies: int = MAX_COPIES,
                  seed: int = SEED) -> DataFrame:
    """How often the mix takes every document.

    Returns one row per input row: ``row`` (a struct of the input's columns),
    ``size`` in words, ``source_size``, ``target`` of its source, and
    ``copies``. Null and empty texts have size 0. Rows without a source form
    one source. Rows equal in id and text are taken alike.
    """
    measured = stored(docs.select(
        F.col(source).alias("source"), F.size(words(F.col(text))).cast("long").alias("size"),
        seeded_hash(F.col(doc_id), F.col(text), seed).alias("hash")), "document-sizes")
    targets = stored(source_targets(measured, weights, budget_share, max_copies), "targets")
    lengths = measured.groupBy("source", "size").agg(F.count("*").alias("n"))
    lengths = (lengths.join(targets.withColumnRenamed("source", "of_source"),
                            F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source"))

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size")  # the choice depends on the lengths alone
        total, budget = int(rows["source_size"].iloc[0]), round(rows["target"].iloc[0])
        full = budget // total if total else 0
        rows["copies"] = full
        rows["extra"] = fill_budget(rows["size"].to_numpy(), rows["n"].to_numpy(),
                                    budget - full * total)
        return rows

    # A group has one row per distinct length of its source.
    plan = stored(lengths.groupBy("source").applyInPandas(
        choose, "source string, size long, n long, source_size long, target double, "
                "copies long, extra long"), "mix")
    limits = hash_limits(measured, plan).select(
        F.col("source").alias("of_source"), F.col("size").alias("of_size"), "last_hash")
    plan = small_or_not(
        plan.join(limits, F.col("source").eqNullSafe(F.col("of_source"))
                  & (F.col("size") == F.col("of_size")), "left")
        .select(F.col("source").alias("plan_source"), F.col("size").alias("plan_size"),
                "source_size", "target", F.col("copies").alias("full"), "last_hash"), "mix-limits")

    rows = docs.select(F.struct("*").alias("row"))
    body = F.col(f"row.`{text}`")
    rows = rows.select(
        "row", F.size(words(body)).cast("long").alias("size"),
        seeded_hash(F.col(f"row.`{doc_id}`"), body, seed).alias("hash"))
    more = F.coalesce(F.col("hash") <= F.col("last_hash"), F.lit(False)).cast("long")
    return (rows.join(plan, F.col(f"row.`{source}`").eqNullSafe(F.col("plan_source"))
                      & (F.col("size") == F.col("plan_size")))
            .select("row", "size", "source_size", "target", (F.col("full") + more).alias("copies")))


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, as often as it takes them."""
    copy, = free_names(docs, "copy")
    return (mix_documents(docs, **options).where("copies > 0")
            .select("row.*", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))
                    .alias(copy)).drop(copy))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document of the folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    return mix_documents(docs).select("row.doc_id", "size", "source_size", "target",
                                      (F.col("size") * F.col("copies")).alias("taken"))
