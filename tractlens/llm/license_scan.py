"""Finds licence notices in documents: fixed phrases, and passages that contain a template.

A passage is a window of words, half as long again as the template, across line
ends. It contains a template if it has nearly all of the template's words, in
any order and with others between. The words of all templates are put in order
of how many documents have them. A window that holds enough of a template must
hold one of its few rarest words, so only the surroundings of those words are
joined with templates and counted exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.llm.common import let, stored

WORD_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Characteristic sentences of common licences, and the label of each.
TEMPLATES = (
    ("mit", "released under the MIT license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
            "software and associated documentation files"),
    ("apache-2", "licensed under the apache license version 2.0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification "
            "are permitted provided that the following conditions are met"),
    ("gpl-3", "licensed under the GNU general public license version 3"),
    ("gpl", "free software you can redistribute it and or modify it under the terms of the GNU "
            "general public license"),
    ("mpl-2", "subject to the terms of the mozilla public license version 2.0"),
    ("cc-by-nc", "licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "licensed under CC BY-SA 4.0"),
    ("cc-by", "licensed under a creative commons attribution 4.0 international license"),
    ("all-rights-reserved", "all rights reserved"),
)
# A window must hold this share of a template's distinct words.
CONTAINMENT = 0.9
# Words in a window for each word of the template.
WINDOW = 1.5


def tokens(text: Column) -> Column:
    """Words of ASCII letters and digits, in lower case, and of all other characters."""
    plain = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                        "abcdefghijklmnopqrstuvwxyz")
    trimmed = F.regexp_replace(plain, f"^{WORD_GAP}", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(F.regexp_replace(trimmed, f"{WORD_GAP}$", ""), WORD_GAP))


def phrase_starts(words: Column, joined: Column, phrase: str) -> Column:
    """Where the phrase's words stand one after the other; ``joined`` has the words between spaces."""
    parts = phrase.split()

    def here(w: Column, i: Column) -> Column:
        fits = F.get(w, i) == parts[0]
        for k, part in enumerate(parts[1:], 1):
            fits = fits & (F.get(w, i + k) == part)
        return fits

    return F.when(F.contains(joined, F.lit(f" {phrase} ")), let(words, lambda w: F.filter(
        F.sequence(F.lit(0), F.size(w) - len(parts)), lambda i: here(w, i)))).otherwise(
        F.array().cast("array<int>"))


def template_table(words: DataFrame, templates: tuple[tuple[str, str], ...],
                   containment: float) -> list[dict]:
    """The templates with their distinct words, the rarest in the documents first.

    ``words`` has one array column. Only counts of the templates' own words
    come back, one row for each.
    """
    spark = words.sparkSession
    sets = spark.createDataFrame([(label, text) for label, text in templates],
                                 "label string, text string")
    sets = [(r["label"], set(r["words"]), math.ceil(WINDOW * len(r["words"]))) for r in
            sets.select("label", tokens(F.col("text")).alias("words")).collect()]
    vocabulary = sorted(set().union(*(s for _, s, _ in sets)))
    held = F.array_intersect(F.col(words.columns[0]), F.array(*map(F.lit, vocabulary)))
    counts = dict(words.select(F.explode(held).alias("word")).groupBy("word").count().collect())
    table = []
    for number, (label, own, window) in enumerate(sets):
        ordered = sorted(own, key=lambda w: (counts.get(w, 0), w))
        table.append({"template": number, "label": label, "words": ordered, "window": window,
                      "needed": math.ceil(containment * len(ordered) - 1e-9)})
    return table


def matching_windows(docs: DataFrame, table: list[dict]) -> DataFrame:
    """Every place where a text contains a template: ``content``, ``label``, ``containment``.

    ``docs`` has ``content``, a key of the text, and its ``words``.
    """
    spark = docs.sparkSession
    prefixes = [(word, t["template"], t["label"], t["words"], t["needed"], t["window"])
                for t in table for word in t["words"][:len(t["words"]) - t["needed"] + 1]]
    rare = F.array(*(F.lit(w) for w in sorted({p[0] for p in prefixes})))
    # One row per template and rare word: bounded by the templates alone.
    templates = F.broadcast(spark.createDataFrame(
        prefixes, "word string, template int, label string, template_words array<string>, "
                  "needed int, window int"))
    reach = max((t["window"] for t in table), default=1) - 1

    def near(w: Column, i: Column) -> Column:
        """The word and those that can share a window with it."""
        start = F.greatest(i - reach, F.lit(0))
        return F.struct(F.get(w, i).alias("word"), (i - start).alias("place"),
                        F.slice(w, start + 1, i - start + 1 + reach).alias("near"))

    places = let(F.col("words"), lambda w: F.transform(F.filter(
        F.sequence(F.lit(0), F.size(w) - 1), lambda i: F.array_contains(rare, F.get(w, i))),
        lambda i: near(w, i)))
    # The number of template words in each window that holds the rare word.
    overlaps = F.transform(
        F.sequence(F.greatest(F.col("place") - F.col("window") + 1, F.lit(0)), F.col("place")),
        lambda start: F.size(F.array_intersect(
            F.slice("near", start + 1, F.col("window")), "template_words")))
    return (docs.where(F.arrays_overlap("words", rare)).select("content", F.inline(places))
            .join(templates, "word")
            .where(F.size(F.array_intersect("near", "template_words")) >= F.col("needed"))
            .withColumn("overlap", F.array_max(overlaps)).where("overlap >= needed")
            .select("content", "label", (F.col("overlap") / F.size("template_words"))
                    .alias("containment")))


def scan_licenses(docs: DataFrame, text: str = "text", phrases: dict[str, str] | None = None,
                  templates: tuple[tuple[str, str], ...] = TEMPLATES,
                  containment: float = CONTAINMENT) -> DataFrame:
    """Licences that each document names.

    Returns one row per input row: ``row`` (a struct of the input's columns),
    ``n_words``, ``starts`` (sorted word positions of all phrases found),
    ``base_labels`` of these phrases, ``labels`` of phrases and templates, and
    ``score``: 1 for a phrase, else the best containment of a template, else
    0. Null and empty texts have no words and no labels.
    """
    phrases = PHRASES if phrases is None else phrases
    body = F.coalesce(F.col(f"row.`{text}`"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row")).select(
        "row", F.xxhash64(body).alias("content"), tokens(body).alias("words"))
    words = docs.select(tokens(F.col(text)).alias("words"))
    table = template_table(words, templates, containment)
    matches = matching_windows(rows.select("content", "words"), table)
    matches = stored(matches.groupBy("content").agg(
        F.collect_set("label").alias("found"), F.max("containment").alias("best")),
        "licence-windows")

    joined = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    rows = rows.withColumn("joined", joined)
    starts = {p: phrase_starts(F.col("words"), F.col("joined"), p) for p in phrases}
    rows = rows.select("row", "content", F.size("words").cast("long").alias("n_words"),
                       *(s.alias(f"starts{i}") for i, s in enumerate(starts.values())))
    base = F.array_compact(F.array(*(F.when(F.size(f"starts{i}") > 0, F.lit(label))
                                     for i, label in enumerate(phrases.values()))))
    found = rows.select("row", "content", "n_words", F.sort_array(F.concat(
        *(f"starts{i}" for i in range(len(phrases))))).alias("starts"),
        F.sort_array(F.array_distinct(base)).alias("base_labels"))
    return (found.join(matches, "content", "left")
            .select("row", "n_words", "starts", "base_labels",
                    F.sort_array(F.array_union("base_labels", F.coalesce(
                        "found", F.array().cast("array<string>")))).alias("labels"),
                    F.when(F.size("starts") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0)))
                    .alias("score")))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document of the folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return scan_licenses(docs).select(
        "row.doc_id", "n_words", F.size("starts").cast("long").alias("n_base"),
        F.get("starts", F.lit(0)).cast("long").alias("first_word"),
        F.array_max("starts").cast("long").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")
