"""Packs documents into training sequences so that similar texts share a sequence.

Every document's tokens are hashed into a vector, which a fixed random matrix
projects to three numbers. A Hilbert curve through that space puts the
documents in an order in which neighbours are alike, and the sequences are cut
from the token stream in that order.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.llm.common import stored
from tractlens.llm.tokens import encode_batch, id_type

SEQUENCE_TOKENS = 2048
END_ID = 1
VECTOR_SIZE = 1024
AXES = 3
AXIS_BITS = 10
# The cube of the curve spans this many standard deviations along each axis.
AXIS_SPAN = 6.0


def word_vocabulary(folder: str | None = None) -> str:
    """The lower-case word vocabulary in a folder of tokenizer files."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def hilbert_keys(points: np.ndarray, bits: int = AXIS_BITS) -> np.ndarray:
    """Position along a Hilbert curve for rows of ``bits``-bit coordinates.

    Undoes the curve's turns from the coarsest cube to the finest, then reads
    the bits of all axes in turn, as a Gray code.
    """
    x = points.T.astype(np.int64).copy()
    axes = len(x)
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for axis in range(axes):
            upper = (x[axis] & bit) != 0
            swap = np.where(upper, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(upper, below, swap)
            x[axis] ^= swap
    for axis in range(1, axes):
        x[axis] ^= x[axis - 1]
    turn = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    keys = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in range(axes):
            keys = keys << 1 | x[axis] >> level & 1
    return keys


def encode_documents(docs: DataFrame, doc_id: str, text: str, vocabulary: str,
                     end_id: int) -> DataFrame:
    """``doc_id``, ``ids`` (of ``id_type``, with the end id) and the projected ``place``."""
    kind = id_type(vocabulary)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        axes = np.random.default_rng(AXES).standard_normal((VECTOR_SIZE, AXES))
        for batch in batches:
            for names, ids in encode_batch(batch, vocabulary, end_id):
                places = []
                for raw in ids.to_pylist():
                    slots = (np.frombuffer(raw, kind).astype(np.uint32) * np.uint32(2654435761)
                             >> np.uint32(22))
                    vector = np.log1p(np.bincount(slots, minlength=VECTOR_SIZE))
                    places.append(vector @ axes / np.linalg.norm(vector))
                yield pa.RecordBatch.from_arrays(
                    [names, ids, pa.array(places, pa.list_(pa.float64()))],
                    ["doc_id", "ids", "place"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return stored(rows.mapInArrow(encoded, "doc_id long, ids binary, place array<double>"),
                  "document-tokens")


def cut_sequences(docs: Iterator[tuple[int | None, bytes]], size: int, first_id: int):
    """Pieces of a stream of documents: (doc_id, start, ids, doc_tokens, sequence_id, offset).

    Sequences are full but for the last tokens of the stream, which go into
    sequences whose sizes are powers of two, so that nothing needs padding.
    """
    number, pending, held = first_id, [], 0

    def emit(wanted: int):
        nonlocal number, held
        offset = 0
        while offset < wanted:
            doc_id, start, ids, total = pending[0]
            n = min(len(ids) // 4, wanted - offset)
            yield doc_id, start, ids[:4 * n], total, number, offset
            if 4 * n == len(ids):
                pending.pop(0)
            else:
                pending[0] = doc_id, start + n, ids[4 * n:], total
            offset += n
        number += 1
        held -= wanted

    for doc_id, ids in docs:
        pending.append((doc_id, 0, memoryview(ids), len(ids) // 4))
        held += len(ids) // 4
        while held >= size:
            yield from emit(size)
    while held:
        yield from emit(1 << held.bit_length() - 1)


def pack_documents(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id",
                   text: str = "text", sequence_tokens: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID) -> DataFrame:
    """Cut all documents, an end id after each, into sequences of similar neighbours.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before
    it), ``length``, ``ids`` (binary, little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence. Null
    and empty texts are an end id alone. Repeated rows are packed each.
    """
    tokens = encode_documents(docs, doc_id, text, vocabulary, end_id)
    kind = id_type(vocabulary)
    axes = [F.element_at("place", i + 1) for i in range(AXES)]
    stats = tokens.agg(*(f(a).alias(f"{f.__name__}{i}") for i, a in enumerate(axes)
                         for f in (F.avg, F.stddev_pop))).first()
    mean = np.array([stats[f"avg{i}"] or 0.0 for i in range(AXES)])
    spread = np.array([stats[f"stddev_pop{i}"] or 1.0 for i in range(AXES)])

    def curve_keys(places: pd.Series) -> pd.Series:
        unit = (np.stack(places.to_list()) - mean) / (AXIS_SPAN * spread) + 0.5
        return pd.Series(hilbert_keys(np.clip(unit * 2 ** AXIS_BITS, 0, 2 ** AXIS_BITS - 1)))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        stream = ((doc_id, np.frombuffer(ids, kind).astype("<u4").tobytes()) for batch in batches
                  for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        rows = []
        for piece in cut_sequences(stream, sequence_tokens, TaskContext.get().partitionId() << 40):
            rows.append(piece)
            if len(rows) == 1000:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    # Equal texts have equal keys; the hash of the id deals them over partitions.
    ordered = (tokens.select("doc_id", "ids", F.pandas_udf(curve_keys, "long")("place")
                             .alias("key"), F.xxhash64("doc_id").alias("tie"))
               .repartitionByRange("key", "tie").sortWithinPartitions("key", "tie"))
    pieces = ordered.select("doc_id", "ids").mapInArrow(
        packed, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, "
                "offset long")
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long")
                         .alias("length"), "ids", "doc_tokens", "sequence_id", "offset")


def join_pieces(pieces: DataFrame) -> DataFrame:
    """One row per sequence: ``sequence_id`` and its ``ids`` as an array."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return pieces.groupBy("sequence_id").agg(
        F.unhex(F.array_join(F.transform(ordered, lambda p: p["ids"]), "")).alias("ids"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of the folder's documents stands in the packed sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return pack_documents(docs, word_vocabulary()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")
