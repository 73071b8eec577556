"""Quality rules for documents, with lines that a host repeats across documents removed.

Every text gets counts of words, symbols, repeated lines and repeated
three-word windows; very short and very repetitive texts fail. Then the lines
of all documents are compared: a line that too many different documents of one
host carry is boilerplate, such as a menu or a footer. It is removed, and a
document that loses more than its allowed share of words is rejected.

Copies of one text count as one document, and so do many near copies, so a text
is never taken for boilerplate because it was collected many times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.llm.common import SPACE, let, small_or_not, stored, words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# A line is boilerplate when more than this many different documents of its
# host carry it. Lines of few words recur by chance, so they must also be in
# more than this share of the host's documents.
MAX_LINE_DOCS = 10
MAX_LINE_SHARE = 0.05
LONG_LINE_WORDS = 5
# A document is depleted when boilerplate held more than this share of its words.
MAX_REMOVED_SHARE = 0.5

# How many word windows stand for a text when near copies are looked for.
SKETCH_PARTS = 32
WINDOW, SHORT_LINE, LONG_LINE = range(3)


def normalised_lines(text: Column) -> Column:
    """One string for each line of the text, without case, spacing and numbers."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09\x0B-\x0D]+", " ")
    return F.split(F.regexp_replace(plain, r"\b[0-9]+\b", "0"), " ?\n ?")


def repeated_window_words(tokens: Column) -> Column:
    """How many words stand in a three-word window that the text holds twice or more.

    Each window becomes one number: its hash in the high bits, its position in
    the low ones. Sorting these brings equal windows together.
    """
    def count(w: Column) -> Column:
        size = F.size(w)
        low = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(size))) - 1
        windows = let(low, lambda mask: F.transform(
            F.sequence(F.lit(0), size - 3),
            lambda i: F.coalesce(
                F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
                .bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("long")), F.lit(0).cast("long"))))
        pairs = let(F.sort_array(windows), lambda s: F.filter(
            F.zip_with(s, F.slice(s, 2, F.size(s)), lambda a, b: F.when(
                a.bitwiseXOR(b).between(0, low), F.array(a.bitwiseAND(low), b.bitwiseAND(low)))),
            lambda pair: pair.isNotNull()))
        starts = F.sort_array(F.array_distinct(F.flatten(pairs)))
        return let(starts, lambda p: F.aggregate(
            F.zip_with(p, F.slice(p, 2, F.greatest(F.size(p), F.lit(1))),
                       lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3).cast("long"))),
            F.lit(0).cast("long"), lambda total, n: total + n))

    return let(tokens, lambda w: F.when(F.size(w) < 4, F.lit(0).cast("long")).otherwise(count(w)))


def text_parts(text: Column) -> Column:
    """Hashes that stand for a text: of its distinct lines, and of a sample of its word windows.

    Each has a ``kind``. The sample is the smallest hash of three-word windows
    in each of ``SKETCH_PARTS`` ranges, so texts that differ in a few words
    have most of it in common.
    """
    def part(value: Column, kind: Column | int) -> Column:
        kind = F.lit(kind) if isinstance(kind, int) else kind
        return F.struct(value.alias("part"), kind.cast("byte").alias("kind"))

    lines = F.transform(F.array_distinct(F.filter(
        F.transform(normalised_lines(text), lambda line: F.btrim(line)), lambda line: line != "")),
        lambda line: part(F.xxhash64(line), F.when(
            F.size(F.split(line, " ", LONG_LINE_WORDS)) >= LONG_LINE_WORDS, LONG_LINE)
            .otherwise(SHORT_LINE)))
    windows = let(words(F.lower(text)), lambda w: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - 3, F.lit(0))),
        lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))))
    bits = 64 - (SKETCH_PARTS - 1).bit_length()
    # In order, the first hash of a range follows one of another range.
    firsts = let(F.sort_array(windows), lambda s: F.filter(s, lambda h, i: (i == 0) | (
        F.shiftright(h, bits) != F.shiftright(F.get(s, i - 1), bits))))
    return F.concat(lines, F.transform(firsts, lambda h: part(h, WINDOW)))


def boilerplate_lines(docs: DataFrame, text: str, host: str, max_docs: int = MAX_LINE_DOCS,
                      max_share: float = MAX_LINE_SHARE) -> DataFrame:
    """For each text with boilerplate: ``host``, ``content`` (its hash) and such ``lines``' hashes.

    A text whose word windows mostly recur in more than ``max_docs`` texts is
    one of many near copies. All that share the smallest such window count as
    one document.
    """
    texts = stored(docs.select(F.col(host).alias("host"), F.xxhash64(text).alias("content"),
                               text_parts(F.coalesce(F.col(text), F.lit(""))).alias("parts"))
                   .dropDuplicates(["host", "content"]), "text-parts")
    n_windows = F.size(F.filter("parts", lambda p: p["kind"] == WINDOW))
    held = texts.select("host", "content", n_windows.alias("n_windows"), F.inline("parts"))
    common = small_or_not(
        held.groupBy("host", "part", "kind").agg(F.count("*").alias("n_texts"))
        .where(F.col("n_texts") > max_docs)
        .select(F.col("host").alias("of_host"), F.col("part").alias("of_part"),
                F.col("kind").alias("of_kind")), "common-parts")
    is_window = F.col("kind") == WINDOW
    shared = (held.join(common, F.col("host").eqNullSafe(F.col("of_host"))
                        & (F.col("part") == F.col("of_part")) & (F.col("kind") == F.col("of_kind")))
              .groupBy("host", "content", "n_windows")
              .agg(F.count(F.when(is_window, 1)).alias("n_common"),
                   F.min(F.when(is_window, F.col("part"))).alias("first_window"),
                   F.collect_list(F.when(~is_window, F.struct("part", "kind"))).alias("lines")))
    near_copy = 2 * F.col("n_common") > F.col("n_windows")
    shared = stored(shared.where(F.size("lines") > 0).select(
        "host", "content", "lines", near_copy.alias("near_copy"),
        F.when(near_copy, F.col("first_window")).otherwise(F.col("content")).alias("document")),
        "shared-lines")
    counts = (shared.select("host", "near_copy", "document", F.inline("lines"))
              .groupBy("host", "part", "kind", "near_copy", "document").agg(F.lit(1).alias("one"))
              .groupBy("host", "part", "kind").agg(F.count("one").alias("n_docs"))
              .where(F.col("n_docs") > max_docs))
    hosts = texts.groupBy(F.col("host").alias("size_host")).agg(F.count("*").alias("host_docs"))
    found = small_or_not(
        counts.join(hosts, F.col("host").eqNullSafe(F.col("size_host")))
        .where((F.col("kind") == LONG_LINE) | (F.col("n_docs") > max_share * F.col("host_docs")))
        .select(F.col("host").alias("of_host"), F.col("part").alias("of_part")), "boilerplate")
    return (shared.select("host", "content", F.inline("lines"))
            .join(found, F.col("host").eqNullSafe(F.col("of_host"))
                  & (F.col("part") == F.col("of_part")))
            .groupBy("host", "content").agg(F.collect_list("part").alias("lines")))


def apply_quality_rules(docs: DataFrame, text: str = "text", host: str = "source",
                        max_docs: int = MAX_LINE_DOCS, max_share: float = MAX_LINE_SHARE,
                        max_removed: float = MAX_REMOVED_SHARE) -> DataFrame:
    """Judge every document and remove boilerplate lines from its text.

    Returns one row per input row: ``row`` (a struct of the input's columns),
    the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` of the whole text, ``base_failed``, ``n_removed_words``,
    ``kept``, and ``clean_text``. A null text counts as empty and fails;
    documents without a host form one host. Repeated rows are each judged, and
    count once where lines are compared.
    """
    common = small_or_not(boilerplate_lines(docs, text, host, max_docs, max_share),
                          "texts-with-boilerplate")
    rows = docs.select(F.struct("*").alias("row"))
    body = F.coalesce(F.col(f"row.`{text}`"), F.lit(""))
    rows = (rows.join(common, F.col(f"row.`{host}`").eqNullSafe(F.col("host"))
                      & (F.xxhash64(F.col(f"row.`{text}`")) == F.col("content")), "left")
            .select("row", "lines", words(body).alias("words")))

    full_lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    left = let(F.split(body, "\n"), lambda raw: F.filter(
        raw, lambda line: ~F.array_contains(F.col("lines"), F.xxhash64(
            F.btrim(normalised_lines(line)[0])))))
    # Made by a generator, as Spark would compute projected columns a second
    # time for a filter on the verdict.
    costly = F.inline(F.array(F.struct(
        F.size("words").cast("long").alias("n_words"),
        repeated_window_words(F.col("words")).alias("n_repeat_words"),
        F.when(F.col("lines").isNull(), body).otherwise(F.array_join(left, "\n"))
        .alias("clean_text"))))
    measured = rows.select("row", "lines", "words", costly).select(
        "row", "lines", "n_words",
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace(body, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(full_lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
        .cast("long").alias("n_dup_lines"),
        "n_repeat_words", "clean_text")
    removed = F.when(F.col("lines").isNull(), F.lit(0)).otherwise(
        F.col("n_words") - F.size(words(F.col("clean_text")))).cast("long")
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    return (measured.withColumn("n_removed_words", removed)
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("n_removed_words")
                                           <= max_removed * F.col("n_words")))
            .drop("lines"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict for every document of the folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    judged = apply_quality_rules(docs)
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "n_removed_words")
