"""Locating and reading the six raw input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tractlens.sources.csv_io import read_csv_table

RAW_TABLES = [
    "ent1_loans", "ent2_loans", "delinq_30_89_wide", "delinq_90_plus_wide",
    "county_lookup", "metro_lookup",
]


@dataclass(frozen=True)
class RawTables:
    """Paths of the raw inputs: one Parquet table (file or folder) per input.

    The two loan files, the two wide delinquency series and the two geography
    lookups, and the loans' origination records for the jobs that need months.
    A loan file that was not delivered is None.
    """

    ent1_loans: str | None
    ent2_loans: str | None
    delinq_30_89_wide: str
    delinq_90_plus_wide: str
    county_lookup: str
    metro_lookup: str
    loan_originations: str | None = None

    @classmethod
    def in_folder(cls, folder: str, suffix: str = ".parquet") -> "RawTables":
        """Tables stored as ``<folder>/<name><suffix>``."""
        folder = folder.rstrip("/")
        return cls(**{name: f"{folder}/{name}{suffix}" for name in
                      [*RAW_TABLES, "loan_originations"]})

    def path(self, name: str) -> str:
        return getattr(self, name)

    def loan_paths(self) -> list[str]:
        return [path for path in (self.ent1_loans, self.ent2_loans) if path]


def read_table(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Read one input: headered CSV if the path ends in ``.csv``, else Parquet."""
    return read_csv_table(spark, path, line_breaks) if path.endswith(".csv") else spark.read.parquet(path)


def input_inventory(spark: SparkSession, tables: RawTables) -> DataFrame:
    """Readability, row count and column count of each raw input.

    Each input is probed on its own: a missing or unreadable table gives
    ``readable = false`` with null counts and never stops the others. Row
    counts come from one Spark job per readable table (Parquet answers a bare
    count from its footers).
    """
    rows = []
    for name in RAW_TABLES:
        try:
            df = read_table(spark, tables.path(name))
            rows.append((name, True, df.count(), len(df.columns)))
        except Exception:
            rows.append((name, False, None, None))
    schema = T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("readable", T.BooleanType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("column_count", T.IntegerType()),
    ])
    return spark.createDataFrame(rows, schema)


def preview_sources(spark: SparkSession, tables: RawTables, n: int = 5) -> dict:
    """First ``n`` rows of each input; a failing input maps to its error text."""
    out = {}
    for name in RAW_TABLES:
        try:
            out[name] = read_table(spark, tables.path(name)).limit(n)
        except Exception as exc:
            out[name] = str(exc).splitlines()[0] if str(exc) else repr(exc)
    return out
