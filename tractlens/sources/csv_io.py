"""Headered CSV files at the edges of the pipeline."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tractlens.functions.columns import conform, normalized_columns
from tractlens.session import new_run_id
from tractlens.sources import store

# Quotes inside a cell are doubled, and white space at a cell's ends belongs to it.
CELLS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False,
         "ignoreTrailingWhiteSpace": False}
# What no cell holds: an empty cell is null, and an empty text is written as two quotes.
NO_CELL = "\0"


def scan_csv(spark: SparkSession, paths: Sequence[str] | str,
             columns: Sequence[tuple[str, T.DataType]] | None = None,
             line_breaks: bool = True) -> DataFrame:
    """Read a headered CSV, trying each path in turn until one exists.

    Cells may hold line breaks. Spark then reads each file in one task, so turn
    ``line_breaks`` off for large files of numbers.

    Every cell is read as text. Column names are trimmed and matched without
    regard to case. With ``columns`` given, only those are kept, by name, and
    each is conformed to its type (bad numbers become null). Without it,
    every column is kept as text under its trimmed name.
    """
    candidates = [paths] if isinstance(paths, str) else list(paths)
    last_error: Exception | None = None
    for path in candidates:
        try:
            raw = spark.read.options(**CELLS, multiLine=line_breaks, nullValue=NO_CELL,
                                     emptyValue="").csv(path)
            break
        except Exception as exc:
            last_error = exc
    else:
        raise FileNotFoundError(f"none of {candidates} could be read") from last_error
    names = normalized_columns(raw)
    if columns is None:
        return raw.select(*[F.col(f"`{src}`").alias(src.strip()) for src in raw.columns])
    cols = []
    for name, target in columns:
        if name not in names:
            raise ValueError(f"CSV has no column {name!r}")
        cols.append(conform(F.col(f"`{names[name]}`"), T.StringType(), target).alias(name))
    return raw.select(*cols)


def sink_csv(df: DataFrame, path: str) -> None:
    """Write a headered CSV folder; an existing path is never overwritten."""
    df.write.mode("errorifexists").options(**CELLS, nullValue="", emptyValue='""').csv(path)


def export_tables(spark: SparkSession, root: str, tables: Mapping[str, DataFrame]) -> str:
    """Write tables as headered CSV, one new run below ``root``; returns the run id.

    Once all are written, the run takes the place of the export before it.
    """
    run_id = new_run_id()
    for name, df in tables.items():
        sink_csv(df, store.run_path(root, run_id, name))
    store.commit(spark, root, run_id, list(tables))
    return run_id


def read_export(spark: SparkSession, root: str, like: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The newest export's tables, with the columns and types of ``like``."""
    run_id = store.latest_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"no export under {root}")
    return {name: spark.read.schema(df.schema).options(**CELLS, multiLine=True, nullValue=NO_CELL,
                                                       emptyValue="")
            .csv(store.run_path(root, run_id, name)) for name, df in like.items()}


def read_csv_table(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """One raw input delivered as CSV, with the column names of its Parquet form.

    Area codes are read as integers, so that lookups join; loan files and
    series convert their other columns themselves.
    """
    table = wide_series_from_csv(spark, path, line_breaks)
    codes = ("county_geoid", "state_fips", "county_fips", "cbsa_metro_code")
    return table.withColumns({c: conform(F.col(c), T.StringType(), T.IntegerType())
                              for c in codes if c in table.columns})


def wide_series_from_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """A wide delinquency CSV with its headers mapped to the Parquet names.

    ``RegionType``, ``State``, ``Name`` and ``FIPSCode`` become region_type,
    state_abbr, region_name and fips_code; a month header ``YYYY-MM`` becomes
    ``mYYYY_MM``; other headers keep their trimmed, lower-case names.
    """
    raw = scan_csv(spark, path, line_breaks=line_breaks)
    fixed_names = {"regiontype": "region_type", "state": "state_abbr", "name": "region_name",
                   "fipscode": "fips_code"}
    out = []
    for c in raw.columns:
        key = c.strip().lower()
        if key in fixed_names:
            out.append(F.col(f"`{c}`").alias(fixed_names[key]))
        elif len(key) == 7 and key[4] == "-" and key[:4].isdigit() and key[5:].isdigit():
            out.append(F.col(f"`{c}`").alias(f"m{key[:4]}_{key[5:]}"))
        else:
            out.append(F.col(f"`{c}`").alias(key))
    return raw.select(*out)
