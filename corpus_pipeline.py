"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it wrote. ``run`` applies all of them to
the documents of a folder:

    from corpus_pipeline import run
    run(spark, "/data/raw").write.parquet("/data/sequences")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.llm.common import stored
from tractlens.llm.mixing import take_mix
from tractlens.llm.packing import pack_documents, word_vocabulary
from tractlens.llm.quality_rules import apply_quality_rules
from tractlens.llm.simhash import keep_one_of_each_group
from tractlens.llm.surrogates import replace_private_data


def with_text(rows: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """The columns of ``row`` with another text, and ``n_chars`` to match it."""
    new = {"text": F.col(text), "n_chars": F.char_length(text).cast("long")}
    return rows.select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in columns))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without boilerplate lines."""
    return with_text(apply_quality_rules(docs).where("kept"), "clean_text", docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with made-up values for personal data and secrets."""
    return with_text(replace_private_data(docs), "safe_text", docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents so that each source gives its share of words; some come twice."""
    return take_mix(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of packed sequences, with their token ids."""
    return pack_documents(docs, word_vocabulary())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("private data", private_data),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each one's result stored for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
