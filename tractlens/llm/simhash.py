"""Near-duplicate documents by SimHash, with no pair within the radius missed.

Each text becomes a 64-bit fingerprint of its word shingles. A family of bit
masks cuts the fingerprints down to the keys of several tables. The masks are
the non-zero combinations of a binary code, so for any few differing bits one
mask leaves them all out, and two fingerprints that differ in no others meet
under one key of that table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.llm.common import small_or_not, stored
from tractlens.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

# A key with more fingerprints than this is compared part against part, each
# pair of parts in a group of its own.
PART_SIZE = 4096


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: a bit is set if over half of the shingles' hashes set it."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8",
                         len(words) - size + 1)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start:start + 65536].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def covering_masks(distance: int) -> list[int]:
    """Masks of which, for any ``distance`` bits, one has none of them.

    Bit i gets the code i % n + 1 of distance + 1 binary digits. A mask takes
    the bits whose code shares an odd number of digits with the mask's number.
    """
    n = 2 ** (distance + 1) - 1
    masks = [sum(1 << i for i in range(64) if (v & (i % n + 1)).bit_count() % 2)
             for v in range(1, n + 1)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def spanning_links(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Enough of the links among the values to keep linked ones together."""
    links = []
    while len(values) > 1:
        reached, values = [values[0]], values[1:]
        while reached and len(values):
            one = reached.pop()
            near = np.bitwise_count((values ^ one).view(np.uint64)) <= distance
            found = values[near]
            if len(found):
                links += [(int(one), int(x)) for x in found]
                reached += list(found)
                values = values[~near]
    return links


def link_groups(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links within each group of rows that are sorted by ``part``."""
    def links(part: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.diff(part, prepend=part[:1] - 1))
        sizes = np.diff(starts, append=len(part))
        two = starts[sizes == 2]
        near = np.bitwise_count((value[two] ^ value[two + 1]).view(np.uint64)) <= distance
        a, b = value[two[near]], value[two[near] + 1]
        more = [pair for s, n in zip(starts[sizes > 2], sizes[sizes > 2])
                for pair in spanning_links(np.unique(value[s:s + n]), distance)]
        more = np.array(more, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([a, more[:, 0]])), pa.array(np.concatenate([b, more[:, 1]]))],
            ["a", "b"])

    part, value = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        part = np.concatenate([part, batch.column(0).to_numpy(zero_copy_only=False)])
        value = np.concatenate([value, batch.column(1).to_numpy(zero_copy_only=False)])
        if len(part) and part[0] != part[-1]:
            done = int(np.flatnonzero(part != part[-1])[-1]) + 1  # the last group may go on
            yield links(part[:done], value[:done])
            part, value = part[done:], value[done:]
    if len(part):
        yield links(part, value)


def near_links(values: DataFrame, distance: int = MAX_DISTANCE,
               part_size: int = PART_SIZE) -> DataFrame:
    """Links ``a``, ``b`` that join all values within the distance, directly or in steps.

    ``values`` has one column of distinct 64-bit numbers.
    """
    value = F.col(values.columns[0])
    keyed = values.select(value.alias("value"), F.explode(F.array(
        *(F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(m)))
          for i, m in enumerate(covering_masks(distance))))).alias("key"))
    crowded = small_or_not(
        keyed.groupBy("key").count().where(F.col("count") > part_size)
        .select("key", F.ceil(F.col("count") / part_size).cast("int").alias("parts")),
        "crowded-keys")
    own = F.pmod(F.xxhash64("value"), "parts").cast("int")
    grouped = (keyed.join(crowded, "key", "left")
               .select("key", "value", F.coalesce("parts", F.lit(1)).alias("parts"))
               .select("key", "value", own.alias("own"),
                       F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
               .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
                       .alias("part"), "value")
               .repartition("part").sortWithinPartitions("part"))
    return grouped.mapInArrow(lambda batches: link_groups(batches, distance),
                              "a long, b long").distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS,
                    distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``distance`` bits.

    Returns one row per input row: ``doc_id``, ``content`` (a hash of the
    text), ``fingerprint``, ``root`` (the smallest fingerprint of the group)
    and ``component_id`` (the smallest document id of the group, null if it
    has none). Texts without words, null ones among them, have fingerprint 0.
    """
    def prints(batches):
        for batch in batches:
            found = [fingerprint(t or b"", shingle_words) for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.int64())],
                ["doc_id", "content", "fingerprint"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                       F.xxhash64(text).alias("content"), F.col(text).cast("binary").alias("text"))
    rows = stored(rows.mapInArrow(prints, "doc_id long, content long, fingerprint long"),
                  "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
                      "distinct-fingerprints")
    roots = connected_components(near_links(distinct.select("fingerprint"), distance))
    rooted = (distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "first_id",
                      F.coalesce("root", "fingerprint").alias("root")))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (rows.join(rooted.select("fingerprint", "root").join(groups, "root"), "fingerprint")
            .select("doc_id", "content", "fingerprint", "root", "component_id"))


def keep_one_of_each_group(docs: DataFrame, doc_id: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """The documents without near duplicates: of each group, the smallest id stays.

    Rows without an id come last, and of equal rows one stays.
    """
    found = near_duplicates(docs, doc_id, text)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "content"))
    kept = (found.groupBy("root").agg(first.alias("first"))
            .select(F.col("first.doc_id").alias("kept_id"),
                    F.col("first.content").alias("kept_content")))
    rows = docs.select(F.struct("*").alias("row"))
    row_id, content = F.col(f"row.`{doc_id}`"), F.xxhash64(f"row.`{text}`")
    return (rows.withColumn("content", content).withColumn("doc_id", row_id.cast("long"))
            .join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id"))
                  & (F.col("content") == F.col("kept_content")), "left_semi")
            .dropDuplicates(["doc_id", "content"]).select("row.*"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the folder."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                        .alias("fingerprint"), "component_id")
