"""Declared column types of the raw loan columns and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

DEC_PCT = T.DecimalType(6, 2)
DEC_RATE = T.DecimalType(6, 3)
DEC_RATIO = T.DecimalType(8, 4)
DEC_INCOME = T.DecimalType(14, 2)
DEC_MONEY = T.DecimalType(16, 2)

# The 24 raw loan columns the workload uses, in load order, with their types.
LOAN_COLUMNS: list[tuple[str, T.DataType]] = [
    ("record_num_sf_ctf", T.LongType()),
    ("enterprise", T.IntegerType()),
    ("state_fips", T.IntegerType()),
    ("county_fips", T.IntegerType()),
    ("cbsa_metro_code", T.IntegerType()),
    ("tract_2020", T.LongType()),
    ("tract_minority_pct", DEC_PCT),
    ("tract_income_med", DEC_INCOME),
    ("tract_income_ratio", DEC_RATIO),
    ("area_concentrated_poverty", T.IntegerType()),
    ("area_high_opp", T.IntegerType()),
    ("income_annual", DEC_INCOME),
    ("ltv", DEC_PCT),
    ("dti_cat", T.IntegerType()),
    ("rate_orig", DEC_RATE),
    ("upb_orig", DEC_MONEY),
    ("property_value", DEC_MONEY),
    ("term_orig", T.IntegerType()),
    ("purpose_ctf", T.IntegerType()),
    ("race1_borr", T.IntegerType()),
    ("ethnicity_borr", T.IntegerType()),
    ("sex_borr", T.IntegerType()),
    ("age_borr_cat", T.IntegerType()),
    ("fthb", T.IntegerType()),
]
LOAN_TYPES = dict(LOAN_COLUMNS)

# The 14 columns of a loan extract.
EXTRACT_COLUMNS = [
    "record_num_sf_ctf", "enterprise", "state_fips", "county_fips", "cbsa_metro_code",
    "tract_2020", "income_annual", "ltv", "dti_cat", "rate_orig", "upb_orig",
    "property_value", "term_orig", "purpose_ctf",
]
TRACT_ATTRS = [
    "tract_minority_pct", "tract_income_med", "tract_income_ratio",
    "area_concentrated_poverty", "area_high_opp",
]
PROFILE_ATTRS = ["race1_borr", "ethnicity_borr", "sex_borr", "age_borr_cat", "fthb"]
# The eight loan measures kept in the loan fact.
LOAN_MEASURES = [
    "income_annual", "ltv", "dti_cat", "rate_orig", "upb_orig", "property_value",
    "term_orig", "purpose_ctf",
]

# Text length limits of the warehouse's name columns.
NAME_LIMITS = {"state_name": 50, "county_name": 100, "cbsa_metro_name": 200}

WAREHOUSE_TABLES = [
    "dim_state", "dim_cbsa", "dim_enterprise", "dim_county", "dim_tract",
    "dim_borrower", "fact_loans", "fact_delinquency",
]

# Primary key, natural key and required columns of each warehouse table.
PRIMARY_KEYS = {
    "dim_state": "state_id", "dim_cbsa": "cbsa_id", "dim_enterprise": "enterprise_id",
    "dim_county": "county_id", "dim_tract": "tract_id", "dim_borrower": "borrower_id",
    "fact_loans": "loan_id", "fact_delinquency": "delinquency_id",
}
NATURAL_KEYS = {
    "dim_state": ["state_fips"], "dim_cbsa": ["cbsa_metro_code"],
    "dim_enterprise": ["enterprise_code"], "dim_county": ["state_id", "county_fips"],
    "dim_tract": ["county_id", "tract_2020"],
}
REQUIRED_COLUMNS = {
    "dim_state": ["state_id", "state_fips", "state_name"],
    "dim_cbsa": ["cbsa_id", "cbsa_metro_code", "cbsa_metro_name"],
    "dim_enterprise": ["enterprise_id", "enterprise_code"],
    "dim_county": ["county_id", "state_id", "county_fips"],
    "dim_tract": ["tract_id", "county_id", "tract_2020"],
    "dim_borrower": ["borrower_id"],
    "fact_loans": ["loan_id", "borrower_id", "tract_id", "cbsa_id", "enterprise_id"],
    "fact_delinquency": ["delinquency_id", "county_id", "year_month"],
}
# (child table, column, parent table, parent column)
FOREIGN_KEYS = [
    ("dim_county", "state_id", "dim_state", "state_id"),
    ("dim_tract", "county_id", "dim_county", "county_id"),
    ("fact_loans", "borrower_id", "dim_borrower", "borrower_id"),
    ("fact_loans", "tract_id", "dim_tract", "tract_id"),
    ("fact_loans", "cbsa_id", "dim_cbsa", "cbsa_id"),
    ("fact_loans", "enterprise_id", "dim_enterprise", "enterprise_id"),
    ("fact_delinquency", "county_id", "dim_county", "county_id"),
]

# Enterprise codes and names: 1 is FNMA, 2 is FHLMC.
ENTERPRISE_NAMES = {1: "FNMA", 2: "FHLMC"}
# Tract cohort labels by area_concentrated_poverty flag.
COHORT_LABELS = {0: "Non-Underserved", 1: "Underserved"}
# Delinquency series type labels and their id digit.
DELINQUENCY_TYPES = {"30_89": 1, "90_plus": 2}
