"""Helpers that the corpus operators share: words, free column names, stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractlens.session import new_run_id, shared_folder

# Words are maximal runs of characters other than ASCII white space.
SPACE = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"

# A table may be broadcast when it has at most this many rows; the callers'
# rows are a few dozen bytes, so this is a few megabytes.
BROADCAST_ROWS = 100_000


def words(text: Column) -> Column:
    """The words of a text, in order; null and blank texts have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, SPACE_RUN))


def let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once for each row.

    A column that a lambda mentions is otherwise computed again for every
    element that the lambda visits.
    """
    return F.transform(F.array(value), body)[0]


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The names, each with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        found.append(name)
    return found


def stored(df: DataFrame, name: str) -> DataFrame:
    """The table, written once to the shared folder and read back.

    Later steps read the files, so that costly steps run once and a lost
    executor takes nothing with it.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/corpus/{name}-{new_run_id()}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_or_not(df: DataFrame, name: str, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """The stored table, marked for broadcast only if its counted rows allow it.

    A larger table is left to an ordinary shuffled join.
    """
    table = stored(df, name)
    return F.broadcast(table) if table.count() <= max_rows else table
