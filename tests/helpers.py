"""Small made-up loan, lookup and delinquency rows for unit tests."""

from __future__ import annotations

from pyspark.sql import types as T

from tractlens.sources.loans import type_loans

RAW_LOAN_SCHEMA = T.StructType([
    T.StructField("record_num_sf_ctf", T.LongType()), T.StructField("enterprise", T.IntegerType()),
    T.StructField("year", T.IntegerType()), T.StructField("state_fips", T.IntegerType()),
    T.StructField("county_fips", T.IntegerType()), T.StructField("cbsa_metro_code", T.IntegerType()),
    T.StructField("tract_2020", T.LongType()), T.StructField("tract_minority_pct", T.DoubleType()),
    T.StructField("tract_income_med", T.DoubleType()),
    T.StructField("tract_income_ratio", T.DoubleType()),
    T.StructField("area_concentrated_poverty", T.IntegerType()),
    T.StructField("area_high_opp", T.IntegerType()), T.StructField("income_annual", T.DoubleType()),
    T.StructField("ltv", T.DoubleType()), T.StructField("dti_cat", T.IntegerType()),
    T.StructField("rate_orig", T.DoubleType()), T.StructField("upb_orig", T.DoubleType()),
    T.StructField("property_value", T.DoubleType()), T.StructField("term_orig", T.IntegerType()),
    T.StructField("purpose_ctf", T.IntegerType()), T.StructField("race1_borr", T.IntegerType()),
    T.StructField("ethnicity_borr", T.IntegerType()), T.StructField("sex_borr", T.IntegerType()),
    T.StructField("age_borr_cat", T.IntegerType()), T.StructField("fthb", T.IntegerType()),
    T.StructField("num_units", T.IntegerType()), T.StructField("occupancy", T.IntegerType()),
    T.StructField("lien_status", T.IntegerType()),
])

DEFAULTS = dict(
    enterprise=1, year=2024, state_fips=17, county_fips=31, cbsa_metro_code=16980,
    tract_2020=100, tract_minority_pct=20.0, tract_income_med=80000.0, tract_income_ratio=1.0,
    area_concentrated_poverty=0, area_high_opp=0, income_annual=100000.0, ltv=80.0, dti_cat=36,
    rate_orig=6.5, upb_orig=300000.0, property_value=400000.0, term_orig=360, purpose_ctf=1,
    race1_borr=5, ethnicity_borr=2, sex_borr=1, age_borr_cat=3, fthb=2, num_units=1,
    occupancy=1, lien_status=1,
)


def raw_loans(spark, rows: list[dict]):
    """Raw loan rows; each dict overrides the defaults and must give record_num_sf_ctf."""
    data = []
    for r in rows:
        full = {**DEFAULTS, **r}
        data.append(tuple(full.get(f.name) for f in RAW_LOAN_SCHEMA.fields))
    return spark.createDataFrame(data, RAW_LOAN_SCHEMA)


def typed_loans(spark, rows: list[dict]):
    return type_loans(raw_loans(spark, rows))


def county_lookup(spark, rows=((17, 31, "Alpha County"), (17, 43, "Beta County"))):
    data = [(s * 1000 + c, s, c, name, "AA", "Statename", 16980) for s, c, name in rows]
    return spark.createDataFrame(
        data, "county_geoid int, state_fips int, county_fips int, county_name string, "
              "state_abbr string, state_name string, cbsa_metro_code int")


def metro_lookup(spark):
    return spark.createDataFrame([(16980, " Metro Area ", "Metropolitan")],
                                 "cbsa_metro_code int, cbsa_metro_name string, metro_type string")
