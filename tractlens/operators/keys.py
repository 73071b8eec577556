"""Surrogate keys of dimension tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(dim: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Give each row of a deduplicated dimension an id 1, 2, ... in key order.

    Ids depend only on the key values, never on input order or partitioning.
    The ordered window runs in one task, so it is only used on dimensions,
    whose size is bounded by their code domain (states, metro areas, counties,
    tracts, borrower profiles) and not by the number of loans; facts get ids
    from arithmetic on their natural keys instead.
    """
    w = Window.orderBy(*order)
    return dim.select(F.row_number().over(w).cast("int").alias(name), *dim.columns)
