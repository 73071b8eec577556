"""Flat marts behind the reports and the statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tractlens.functions.columns import decode
from tractlens.schemas import COHORT_LABELS, ENTERPRISE_NAMES, EXTRACT_COLUMNS, TRACT_ATTRS

# Model features of the rate regression: (term name, expression over the mart).
MODEL_TERMS = [
    ("Income ($K)", "income_annual / 1000"),
    ("LTV", "ltv"),
    ("DTI", "dti_cat"),
    ("Underserved Tract", "area_concentrated_poverty"),
    ("Minority %", "tract_minority_pct"),
    ("Income Ratio", "tract_income_ratio"),
    ("Enterprise", "enterprise"),
]
MODEL_INPUTS = ["rate_orig", "income_annual", "ltv", "dti_cat", "area_concentrated_poverty",
                "tract_minority_pct", "tract_income_ratio", "enterprise"]
FEATURES = [f"x{i}" for i in range(1, len(MODEL_TERMS) + 1)]
TERM_NAMES = ["Intercept"] + [t for t, _ in MODEL_TERMS]


def loan_mart(extract: DataFrame, tract_keys: DataFrame, county_lookup: DataFrame) -> DataFrame:
    """In-scope loans with their tract attributes, county name and labels.

    Tract attributes come from the tract dimension row of the same state,
    county and tract code; the county name from the lookup, trimmed. The row
    count equals the extract's: both lookups are left joins on unique keys.
    """
    tracts = tract_keys.select("state_fips", "county_fips", "tract_2020", *TRACT_ATTRS)
    names = county_lookup.select("state_fips", "county_fips",
                                 F.trim("county_name").alias("county_name"))
    return (extract
            .join(tracts, ["state_fips", "county_fips", "tract_2020"], "left")
            .join(names, ["state_fips", "county_fips"], "left")
            .select(*EXTRACT_COLUMNS, *TRACT_ATTRS, "county_name",
                    decode(F.col("enterprise"), ENTERPRISE_NAMES).alias("enterprise_name"),
                    decode(F.col("area_concentrated_poverty"), COHORT_LABELS)
                    .alias("underserved")))


def delinquency_mart(fact: DataFrame, dim_county: DataFrame) -> DataFrame:
    """Delinquency facts with county code and name; rates as doubles."""
    return (fact.join(dim_county.select("county_id", "county_fips", "county_name"),
                      "county_id", "left")
            .select("county_id", "county_fips", "county_name",
                    F.col("year_month").cast(T.DateType()).alias("year_month"),
                    F.col("delinquency_rate").cast(T.DoubleType()).alias("delinquency_rate"),
                    "delinquency_type"))


def model_rows(mart: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Complete cases of the rate model with the seven features as doubles.

    Columns: ``keep``, enterprise, record_num_sf_ctf, y (the note rate) and
    x1..x7 in the order of MODEL_TERMS.
    """
    complete = mart.dropna(subset=MODEL_INPUTS)
    return complete.select(
        *keep, "enterprise", "record_num_sf_ctf",
        F.col("rate_orig").cast("double").alias("y"),
        *[F.expr(f"cast({expr} as double)").alias(x)
          for (_, expr), x in zip(MODEL_TERMS, FEATURES)])


def as_doubles(loans: DataFrame) -> DataFrame:
    """Decimal columns cast to double."""
    return loans.select(*[
        F.col(f.name).cast("double").alias(f.name) if isinstance(f.dataType, T.DecimalType)
        else F.col(f.name) for f in loans.schema.fields])


# Reference SQL (DuckDB dialect, raw tables as views) for the in-scope loans
# and the loan mart's labels; used to check the jobs that count over them.
IN_SCOPE_LOANS_SQL = """
loaded AS (
  SELECT * FROM ent1_loans UNION ALL BY NAME SELECT * FROM ent2_loans
), scoped AS (
  SELECT DISTINCT ON (enterprise, record_num_sf_ctf) *
  FROM loaded WHERE state_fips = 17 AND cbsa_metro_code = 16980
), tract_sets AS (
  SELECT state_fips, county_fips, tract_2020, tract_minority_pct, tract_income_med,
         tract_income_ratio, area_concentrated_poverty, area_high_opp, count(*) AS n
  FROM scoped WHERE county_fips IS NOT NULL GROUP BY ALL
), kept_tracts AS (
  SELECT * FROM tract_sets
  QUALIFY row_number() OVER (
    PARTITION BY state_fips, county_fips, tract_2020
    ORDER BY n DESC, tract_minority_pct ASC NULLS LAST, tract_income_med ASC NULLS LAST,
             tract_income_ratio ASC NULLS LAST, area_concentrated_poverty ASC NULLS LAST,
             area_high_opp ASC NULLS LAST) = 1
), mart AS (
  SELECT s.enterprise, s.record_num_sf_ctf, s.state_fips, s.county_fips, s.tract_2020,
         s.rate_orig, t.area_concentrated_poverty, trim(c.county_name) AS county_name,
         CASE t.area_concentrated_poverty WHEN 1 THEN 'Underserved'
              WHEN 0 THEN 'Non-Underserved' END AS underserved
  FROM scoped s
  LEFT JOIN kept_tracts t USING (state_fips, county_fips, tract_2020)
  LEFT JOIN county_lookup c USING (state_fips, county_fips)
)
"""
