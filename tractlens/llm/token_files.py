"""Token files: a corpus as numbers of one to four bytes, the frequent ids the shortest.

Ids are renumbered by how often the corpus has them. Each number takes as many
whole bytes as it needs; two bits per number say how many, and these control
bytes lie apart from the data, so a table lookup decodes a whole block.

A folder of token files holds two Parquet tables: ``ranks`` (the id of each
number) and ``blocks``, in document order. Parquet's writer makes them appear
whole or not at all, wherever Spark can write.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractlens.llm.common import small_or_not, stored
from tractlens.llm.tokens import encode_batch, id_type
from tractlens.session import new_run_id, shared_folder

END_ID = 2
BLOCK_IDS = 1 << 20

# For each control byte, the number of data bytes of its four numbers.
SIZES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def byte_vocabulary(folder: str | None = None) -> str:
    """The byte-level vocabulary in a folder of tokenizer files."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    extra = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    padded = np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    padded[:len(numbers)] = extra
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1)
    data = numbers.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control.astype(np.uint8).tobytes(), data[np.arange(4) <= extra[:, None]].tobytes()


def unpack_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The numbers that ``pack_numbers`` was given."""
    sizes = SIZES[np.frombuffer(control, np.uint8)].ravel()[:count]
    ends = np.cumsum(sizes)
    raw = np.frombuffer(data, np.uint8)
    out = np.zeros(count, np.uint32)
    for k in range(4):
        has = sizes > k
        out[has] |= raw[(ends - sizes)[has] + k].astype(np.uint32) << np.uint32(8 * k)
    return out


def encode_corpus(docs: DataFrame, vocabulary: str, doc_id: str, text: str,
                  end_id: int) -> DataFrame:
    """``doc_id`` and ``ids`` (of ``id_type``, with the end id)."""
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names, ids in encode_batch(batch, vocabulary, end_id):
                yield pa.RecordBatch.from_arrays([names, ids], ["doc_id", "ids"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return stored(rows.mapInArrow(encoded, "doc_id long, ids binary"), "corpus-tokens")


def rank_ids(tokens: DataFrame, kind: str) -> np.ndarray:
    """All ids that occur, the most frequent first; as many as the vocabulary at most."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0).to_pylist():
                new = np.bincount(np.frombuffer(ids, kind), minlength=len(total))
                new[:len(total)] += total
                total = new
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    counts = (tokens.select("ids").mapInArrow(counted, "id long, n long")
              .groupBy("id").agg(F.sum("n").alias("n")).toArrow())
    ids, n = counts["id"].to_numpy(), counts["n"].to_numpy()
    return ids[np.lexsort((ids, -n))].astype(np.uint32)


def write_token_files(docs: DataFrame, path: str, vocabulary: str, doc_id: str = "doc_id",
                      text: str = "text", end_id: int = END_ID,
                      block_ids: int = BLOCK_IDS) -> None:
    """Encode all documents, an end id after each, into a new folder in order of their ids.

    Rows without an id come first; rows of one id stand side by side. Null and
    empty texts are an end id alone.
    """
    tokens = encode_corpus(docs, vocabulary, doc_id, text, end_id)
    kind = id_type(vocabulary)
    width = np.dtype(kind).itemsize
    ranked = rank_ids(tokens, kind)
    rank_of = np.zeros(int(ranked.max(initial=0)) + 1, np.uint32)
    rank_of[ranked] = np.arange(len(ranked), dtype=np.uint32)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, names, texts, held = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pa.RecordBatch:
            numbers = rank_of[np.frombuffer(b"".join(texts), kind)]
            control, data = pack_numbers(numbers)
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int64()), pa.array([before], pa.int64()),
                 pa.array([names], pa.list_(pa.int64())),
                 pa.array([[len(t) // width for t in texts]], pa.list_(pa.int64())),
                 pa.array([control], pa.binary()), pa.array([data], pa.binary())],
                ["part", "before", "doc_ids", "sizes", "control", "data"])

        for batch in batches:
            for name, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                names.append(name)
                texts.append(ids)
                held += len(ids) // width
                if held >= block_ids:
                    yield block()
                    before, names, texts, held = before + held, [], [], 0
        if names:
            yield block()

    spark = docs.sparkSession
    (tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.crc32("ids"))
     .mapInArrow(blocks, "part long, before long, doc_ids array<long>, sizes array<long>, "
                         "control binary, data binary")
     .write.option("compression", "zstd").parquet(f"{path}/blocks"))
    spark.createDataFrame(pa.table({"rank": np.arange(len(ranked)), "id": ranked.astype(np.int64)})
                          ).write.parquet(f"{path}/ranks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` is binary: little-endian unsigned 32-bit numbers.
    """
    ranks = spark.read.parquet(f"{path}/ranks").toArrow()
    id_of = np.zeros(ranks.num_rows, np.uint32)
    id_of[ranks["rank"].to_numpy()] = ranks["id"].to_numpy()
    blocks = spark.read.parquet(f"{path}/blocks")
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n)
    parts = blocks.groupBy("part").agg(F.sum(size).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = small_or_not(parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0))
                                      .alias("part_start")), "file-starts")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["sizes"], np.int64)
                ids = id_of[unpack_numbers(row["control"], row["data"], int(sizes.sum()))]
                ends, raw = np.cumsum(sizes), ids.tobytes()
                texts = [raw[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - sizes),
                     pa.array(sizes), pa.array(texts, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return (blocks.join(parts, "part")
            .select((F.col("part_start") + F.col("before")).alias("start"), "doc_ids", "sizes",
                    "control", "data")
            .mapInArrow(decoded, "doc_id long, start long, n_tokens long, ids binary"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """What the token files of the folder's documents hold, read back after writing."""
    path = f"{shared_folder(spark)}/corpus/token-files-{new_run_id()}"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    write_token_files(docs, path, byte_vocabulary())
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
