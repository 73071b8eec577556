"""Dimension and fact builds of the eight-table loan warehouse.

Every builder is a DataFrame -> DataFrame function. Dimensions are the
distinct natural keys of the in-scope loans, numbered in key order; facts get
ids from arithmetic on their natural keys, so no global window ever runs
over a fact and ids do not depend on partitioning or input order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractlens.functions.columns import compose_fips, to_rate
from tractlens.operators.keys import number_rows
from tractlens.schemas import (DELINQUENCY_TYPES, EXTRACT_COLUMNS, LOAN_MEASURES,
                               PROFILE_ATTRS, TRACT_ATTRS)
from tractlens.sources.delinquency import county_rows, month_columns


def loan_extract(loans: DataFrame) -> DataFrame:
    """The 14 loan columns of the in-scope loans."""
    return loans.select(*EXTRACT_COLUMNS)


def dim_state(loans: DataFrame, county_lookup: DataFrame) -> DataFrame:
    """One row per state of the loans that the lookup names, numbered by code."""
    names = (county_lookup.groupBy("state_fips")
             .agg(F.min(F.trim("state_name")).alias("state_name")))
    states = (loans.where(F.col("state_fips").isNotNull())
              .select("state_fips").distinct()
              .join(names, "state_fips", "inner"))
    return number_rows(states, ["state_fips"], "state_id").select(
        "state_id", "state_fips", "state_name")


def dim_cbsa(loans: DataFrame, metro_lookup: DataFrame) -> DataFrame:
    """One row per metro code of the loans that the lookup names, numbered by code."""
    names = metro_lookup.select("cbsa_metro_code",
                                F.trim("cbsa_metro_name").alias("cbsa_metro_name"))
    codes = (loans.where(F.col("cbsa_metro_code").isNotNull())
             .select("cbsa_metro_code").distinct()
             .join(names, "cbsa_metro_code", "inner"))
    return number_rows(codes, ["cbsa_metro_code"], "cbsa_id").select(
        "cbsa_id", "cbsa_metro_code", "cbsa_metro_name")


def dim_enterprise(spark: SparkSession) -> DataFrame:
    """The two loan purchasers: id 1 is code 1 (FNMA), id 2 is code 2 (FHLMC)."""
    # Spark knows the size of literal rows, and so joins them without a shuffle.
    return spark.sql("SELECT * FROM VALUES (1, 1), (2, 2) AS t(enterprise_id, enterprise_code)")


def county_keys(loans: DataFrame, states: DataFrame, county_lookup: DataFrame) -> DataFrame:
    """County dimension with its state code and 5-digit code kept for lookups.

    One row per (state_fips, county_fips) of the loans, codes the lookup does
    not know included; numbered in code order.
    """
    names = county_lookup.select("state_fips", "county_fips",
                                 F.trim("county_name").alias("county_name"))
    counties = (loans.where(F.col("state_fips").isNotNull() & F.col("county_fips").isNotNull())
                .select("state_fips", "county_fips").distinct()
                .join(states.select("state_fips", "state_id"), "state_fips", "left")
                .join(names, ["state_fips", "county_fips"], "left"))
    return (number_rows(counties, ["state_fips", "county_fips"], "county_id")
            .withColumn("county_geoid", compose_fips(F.col("state_fips"), F.col("county_fips")))
            .select("county_id", "state_id", "state_fips", "county_fips", "county_geoid",
                    "county_name"))


def dim_county(keys: DataFrame) -> DataFrame:
    return keys.select("county_id", "state_id", "county_fips", "county_name")


def tract_attribute_sets(loans: DataFrame) -> DataFrame:
    """Loans per county-qualified tract and attribute combination, ranked.

    ``choice`` is 1 for the combination the tract dimension keeps: carried by
    the most loans, ties to the first in ascending order of the five
    attributes, nulls last. The counting aggregate combines map-side, so a
    tract holding a large share of all loans shrinks to a handful of rows
    before it is shuffled; the window then runs over those few rows per tract.
    """
    sets = (loans.where(F.col("county_fips").isNotNull())
            .groupBy("state_fips", "county_fips", "tract_2020", *TRACT_ATTRS)
            .agg(F.count(F.lit(1)).alias("loans")))
    w = Window.partitionBy("state_fips", "county_fips", "tract_2020").orderBy(
        F.col("loans").desc(), *[F.col(a).asc_nulls_last() for a in TRACT_ATTRS])
    return (sets.withColumn("choice", F.row_number().over(w))
            .withColumn("combinations", F.count(F.lit(1)).over(
                Window.partitionBy("state_fips", "county_fips", "tract_2020"))))


def tract_keys(loans: DataFrame, counties: DataFrame) -> DataFrame:
    """Tract dimension with its state and county codes kept for lookups."""
    kept = tract_attribute_sets(loans).where(F.col("choice") == 1)
    tracts = kept.join(counties.select("county_id", "state_fips", "county_fips"),
                       ["state_fips", "county_fips"], "inner")
    return (number_rows(tracts, ["county_id", "tract_2020"], "tract_id")
            .select("tract_id", "county_id", "state_fips", "county_fips", "tract_2020",
                    *TRACT_ATTRS))


def dim_tract(keys: DataFrame) -> DataFrame:
    return keys.select("tract_id", "county_id", "tract_2020", *TRACT_ATTRS)


def borrower_extract(loans: DataFrame) -> DataFrame:
    """Every in-scope loan with its five profile attributes, not deduplicated."""
    return loans.select("enterprise", "record_num_sf_ctf", *PROFILE_ATTRS)


def dim_borrower(loans: DataFrame) -> DataFrame:
    """One row per distinct five-attribute profile; null is a value of its own."""
    profiles = loans.select(*PROFILE_ATTRS).distinct()
    return number_rows(profiles, [F.col(a).asc_nulls_first() for a in PROFILE_ATTRS],
                       "borrower_id").select("borrower_id", *PROFILE_ATTRS)


def resolved_loans(loans: DataFrame, enterprises: DataFrame, borrowers: DataFrame,
                   counties: DataFrame, tracts: DataFrame, cbsas: DataFrame) -> DataFrame:
    """In-scope loans with each dimension id looked up; misses stay null.

    Each lookup is an equi-join to a dimension; the borrower lookup matches
    all five profile attributes with null equal to null. Dimensions are
    bounded by their code domains, so Spark broadcasts them after checking
    their size; beyond the broadcast limit it falls back to a shuffle join.
    """
    ent = enterprises.select("enterprise_id", F.col("enterprise_code").alias("enterprise"))
    out = loans.join(ent, "enterprise", "left")
    b = borrowers.select("borrower_id", *[F.col(a).alias(f"_b_{a}") for a in PROFILE_ATTRS])
    cond = None
    for a in PROFILE_ATTRS:
        term = out[a].eqNullSafe(b[f"_b_{a}"])
        cond = term if cond is None else cond & term
    out = out.join(b, cond, "left").drop(*[f"_b_{a}" for a in PROFILE_ATTRS])
    out = out.join(counties.select("county_id", "state_fips", "county_fips"),
                   ["state_fips", "county_fips"], "left")
    t = tracts.select("tract_id", "state_fips", "county_fips", "tract_2020")
    out = out.join(t, ["state_fips", "county_fips", "tract_2020"], "left")
    out = out.join(cbsas.select("cbsa_id", "cbsa_metro_code"), "cbsa_metro_code", "left")
    return out


def fact_loans(resolved: DataFrame, named_metros: bool = True) -> DataFrame:
    """Loans whose four dimension ids all resolved, with the eight measures.

    loan_id = enterprise * 10^12 + record number, unique per loan. Without
    ``named_metros``, loans in a metro area without a name stay, their id null.
    """
    return (resolved
            .where(F.col("enterprise_id").isNotNull() & F.col("borrower_id").isNotNull()
                   & F.col("tract_id").isNotNull()
                   & (F.col("cbsa_id").isNotNull() | F.lit(not named_metros)))
            .select((F.col("enterprise").cast("long") * 1_000_000_000_000
                     + F.col("record_num_sf_ctf")).alias("loan_id"),
                    "borrower_id", "tract_id", "cbsa_id", "enterprise_id", *LOAN_MEASURES))


def delinquency_cells(wide: DataFrame, counties: DataFrame, kind: str) -> DataFrame:
    """Unpivot one wide series into one row per in-scope county and month cell.

    Rows are first cut to counties of the dimension (a join on the cleaned
    5-digit code, before the unpivot multiplies the rows); every ``mYYYY_MM``
    column becomes one row, also when the cell is empty. ``cell`` is the raw
    text of the month cell.
    """
    months = month_columns(wide)
    keyed = county_rows(wide).join(
        counties.select(F.col("county_geoid").alias("fips"), "county_id"), "fips", "inner")
    labels = [f"{y:04d}_{m:02d}" for _, y, m in months]
    stacked = keyed.select(
        "county_id",
        *[F.col(f"`{name}`").cast("string").alias(lab) for (name, _, _), lab in zip(months, labels)],
    ).unpivot(["county_id"], labels, "ym", "cell")
    digit = DELINQUENCY_TYPES[kind]
    year = F.substring("ym", 1, 4).cast("int")
    month = F.substring("ym", 6, 2).cast("int")
    return stacked.select(
        (F.col("county_id").cast("long") * 10_000_000 + year * 1000 + month * 10 + digit)
        .alias("delinquency_id"),
        "county_id",
        F.make_date(year, month, F.lit(1)).alias("year_month"),
        "cell",
        F.lit(kind).alias("delinquency_type"),
    )


def delinquency_long(wide: DataFrame, counties: DataFrame, kind: str) -> DataFrame:
    """Long delinquency rows of one series; the rate is the trimmed cell as a number
    rounded half away from zero to 3 places, null for blank, NA or other text."""
    return delinquency_cells(wide, counties, kind).select(
        "delinquency_id", "county_id", "year_month",
        to_rate(F.col("cell")).alias("delinquency_rate"), "delinquency_type")


def fact_delinquency(wide_30_89: DataFrame, wide_90_plus: DataFrame,
                     counties: DataFrame) -> DataFrame:
    """Both series in long form, one row per county, month and type."""
    return delinquency_long(wide_30_89, counties, "30_89").unionByName(
        delinquency_long(wide_90_plus, counties, "90_plus"))


def merge_delinquency_release(existing: DataFrame, release: DataFrame) -> DataFrame:
    """Merge a newer release into the delinquency fact by (county, month, type).

    A key present in the release takes the release's row, even with a null
    rate; keys only in the existing table keep their row. One anti-join on
    the key and a union: merging the same release again gives the same rows.
    """
    key = ["county_id", "year_month", "delinquency_type"]
    kept = existing.join(release.select(*key).distinct(), key, "left_anti")
    return kept.select(*existing.columns).unionByName(release.select(*existing.columns))


# Reference SQL of the borrower dimension (DuckDB dialect, raw tables as views).
DIM_BORROWER_SQL = """
WITH loaded AS (SELECT * FROM ent1_loans UNION ALL BY NAME SELECT * FROM ent2_loans),
scoped AS (
  SELECT DISTINCT ON (enterprise, record_num_sf_ctf) *
  FROM loaded WHERE state_fips = 17 AND cbsa_metro_code = 16980
), profiles AS (
  SELECT DISTINCT race1_borr, ethnicity_borr, sex_borr, age_borr_cat, fthb FROM scoped
)
SELECT (row_number() OVER (ORDER BY race1_borr NULLS FIRST, ethnicity_borr NULLS FIRST,
        sex_borr NULLS FIRST, age_borr_cat NULLS FIRST, fthb NULLS FIRST))::INTEGER
         AS borrower_id, race1_borr, ethnicity_borr, sex_borr, age_borr_cat, fthb
FROM profiles
"""

DIM_ENTERPRISE_SQL = """
SELECT * FROM (VALUES (1, 1), (2, 2)) AS t(enterprise_id, enterprise_code)
"""


def _with_scope(body: str) -> str:
    from tractlens.plans.marts import IN_SCOPE_LOANS_SQL
    return "WITH " + IN_SCOPE_LOANS_SQL + ", " + body


_STATES_SQL = """
dim_state AS (
  SELECT (row_number() OVER (ORDER BY state_fips))::INTEGER AS state_id, state_fips, state_name
  FROM (SELECT DISTINCT state_fips FROM scoped WHERE state_fips IS NOT NULL)
  JOIN (SELECT state_fips, min(trim(state_name)) AS state_name FROM county_lookup
        GROUP BY state_fips) USING (state_fips)
)
"""

DIM_STATE_SQL = _with_scope(_STATES_SQL + "SELECT * FROM dim_state")

DIM_CBSA_SQL = _with_scope("""
codes AS (SELECT DISTINCT cbsa_metro_code FROM scoped WHERE cbsa_metro_code IS NOT NULL)
SELECT (row_number() OVER (ORDER BY cbsa_metro_code))::INTEGER AS cbsa_id, cbsa_metro_code,
       trim(cbsa_metro_name) AS cbsa_metro_name
FROM codes JOIN metro_lookup USING (cbsa_metro_code)
""")

DIM_COUNTY_SQL = _with_scope(_STATES_SQL + """,
counties AS (
  SELECT DISTINCT state_fips, county_fips FROM scoped
  WHERE state_fips IS NOT NULL AND county_fips IS NOT NULL
)
SELECT (row_number() OVER (ORDER BY c.state_fips, c.county_fips))::INTEGER AS county_id,
       d.state_id, c.county_fips, trim(l.county_name) AS county_name
FROM counties c LEFT JOIN dim_state d USING (state_fips)
LEFT JOIN county_lookup l USING (state_fips, county_fips)
""")

DIM_TRACT_SQL = _with_scope("""
counties AS (
  SELECT (row_number() OVER (ORDER BY state_fips, county_fips))::INTEGER AS county_id,
         state_fips, county_fips
  FROM (SELECT DISTINCT state_fips, county_fips FROM scoped
        WHERE state_fips IS NOT NULL AND county_fips IS NOT NULL)
)
SELECT (row_number() OVER (ORDER BY c.county_id, t.tract_2020))::INTEGER AS tract_id,
       c.county_id, t.tract_2020,
       CAST(t.tract_minority_pct AS DECIMAL(6,2)) AS tract_minority_pct,
       CAST(t.tract_income_med AS DECIMAL(14,2)) AS tract_income_med,
       CAST(t.tract_income_ratio AS DECIMAL(8,4)) AS tract_income_ratio,
       t.area_concentrated_poverty, t.area_high_opp
FROM kept_tracts t JOIN counties c USING (state_fips, county_fips)
""")
