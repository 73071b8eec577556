"""Reading the wide monthly delinquency series."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlens.functions.columns import fips_number, number_text, to_rate

_MONTH = re.compile(r"^m(\d{4})_(\d{2})$")


def month_columns(df: DataFrame) -> list[tuple[str, int, int]]:
    """Month columns named ``mYYYY_MM`` with a valid month, as (name, year, month).

    The header is the schema: every such column is a month, whatever its
    position; other columns (identifiers, notes) are not.
    """
    out = []
    for name in df.columns:
        m = _MONTH.match(name.strip())
        if m and 1 <= int(m.group(2)) <= 12 and int(m.group(1)) >= 1:
            out.append((name, int(m.group(1)), int(m.group(2))))
    return out


def with_fips(wide: DataFrame) -> DataFrame:
    """Add ``fips``: the code with apostrophes and white space removed, as a number."""
    return wide.withColumn("fips", fips_number(F.col("fips_code")))


def county_rows(wide: DataFrame) -> DataFrame:
    """The counties' rows with ``fips``. State, metro and national rows go, whatever their code."""
    return with_fips(wide.where(F.trim("region_type") == "County"))


def rated_month_count(wide: DataFrame) -> F.Column:
    """Number of month cells of a row that hold a number."""
    cells = [
        F.when(number_text(F.col(f"`{name}`")).isNotNull(), 1).otherwise(0)
        for name, _, _ in month_columns(wide)
    ]
    if not cells:
        return F.lit(0).cast("bigint")
    total = cells[0]
    for c in cells[1:]:
        total = total + c
    return total.cast("bigint")


def region_series(wide: DataFrame, region_type: str) -> DataFrame:
    """``fips`` and ``rates`` of every region of a type: its whole series in one row.

    ``rates`` has an element for each of ``series_months``, null where the cell
    holds no number. A region delivered twice counts once. The nation's code is
    not a number, so its ``fips`` is null.
    """
    cells = F.array(*(F.col(f"`{name}`").cast("string") for name, _, _ in month_columns(wide)))
    return (with_fips(wide.where(F.trim("region_type") == region_type))
            .select("fips", F.transform(cells, lambda cell: to_rate(cell)).alias("rates"))
            .dropDuplicates(["fips"]))


def series_months(wide: DataFrame) -> F.Column:
    """The first day of each month of the series, as an array in the order of its rates."""
    return F.array(*(F.lit(date(year, month, 1)) for _, year, month in month_columns(wide)))


def region_rates(wide: DataFrame, region_type: str) -> DataFrame:
    """``fips``, ``year_month`` and ``rate`` of every region of a type, rated months only."""
    return (region_series(wide, region_type)
            .select("fips", F.inline(F.arrays_zip(series_months(wide).alias("year_month"),
                                                  F.col("rates").alias("rate")))
                    .alias("year_month", "rate"))
            .where(F.col("rate").isNotNull()))
