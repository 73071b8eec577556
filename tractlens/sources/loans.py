"""Loading the raw loan files into one typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.functions.columns import conform, normalized_columns
from tractlens.schemas import LOAN_COLUMNS
from tractlens.sources.tables import read_table


def type_loans(raw: DataFrame) -> DataFrame:
    """Select the 24 used loan columns by name and conform them to their types.

    Names are matched after trimming white space and ignoring case; all other
    columns are dropped. NaN, text that is not a number and values too large
    for a type become null; decimals are rounded half away from zero.
    A missing column raises, since the loan fact cannot be built without it.
    """
    names = normalized_columns(raw)
    fields = {f.name: f.dataType for f in raw.schema.fields}
    cols = []
    for name, target in LOAN_COLUMNS:
        if name not in names:
            raise ValueError(f"loan file has no column {name!r}")
        src = names[name]
        cols.append(conform(F.col(f"`{src}`"), fields[src], target).alias(name))
    return raw.select(*cols)


def load_loans(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read every loan file, type it, and stack the files by column name.

    One output row per input row; repeated deliveries are kept here.
    """
    frames = [type_loans(read_table(spark, p, line_breaks=False)) for p in paths]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def in_scope(loans: DataFrame, state_fips: int, cbsa_metro_code: int) -> DataFrame:
    """Rows in the state and metro area of the scope; a null in either is out."""
    return loans.where((F.col("state_fips") == state_fips)
                       & (F.col("cbsa_metro_code") == cbsa_metro_code))


def one_per_record(loans: DataFrame) -> DataFrame:
    """One row per (enterprise, record number).

    Repeated deliveries of a record are identical copies, so any copy stands
    for the loan. The aggregate combines map-side first, so a record delivered
    many times never concentrates in one shuffle partition.
    """
    return loans.dropDuplicates(["enterprise", "record_num_sf_ctf"])


def record_rows(records: DataFrame) -> DataFrame:
    """Typed origination records: the loan's key, its ``month`` (the first day) and ``county_geoid``."""
    return records.select(
        F.col("enterprise").cast("int").alias("enterprise"),
        F.col("record_num_sf_ctf").cast("long").alias("record_num_sf_ctf"),
        F.trunc(F.col("origination_month").cast("date"), "month").alias("month"),
        F.col("county_geoid").cast("int").alias("county_geoid"))


def originations(records: DataFrame) -> DataFrame:
    """One row per loan with a record: its ``month`` (the first day) and ``county_geoid``."""
    return one_per_record(record_rows(records))


def with_origination(loans: DataFrame, records: DataFrame) -> DataFrame:
    """Loans, one row each, with the month and county of their record; null without one.

    Both sides are dealt out by the loan's key alone, so removing repeats and
    joining need one shuffle each.
    """
    return loans.join(records, ["enterprise", "record_num_sf_ctf"], "left")


def dated_loans(loaded: DataFrame, records: DataFrame) -> DataFrame:
    """Every loaded loan, one row each, with the month and county of its record.

    ``loaded`` and ``records`` may hold repeats, which are identical copies.
    Loans and records are merged by one aggregate over the rows of both. So a
    task holds each loan once, where a join would also sort both sides.
    """
    key = ["enterprise", "record_num_sf_ctf"]
    rows = loaded.withColumn("_loan", F.lit(True)).unionByName(
        record_rows(records).dropna(subset=key), allowMissingColumns=True)
    return (rows.groupBy(*key).agg(*(F.max(c).alias(c) for c in rows.columns if c not in key))
            .where("_loan").drop("_loan"))
