"""The twelve business questions over the warehouse tables.

Each takes a mapping of warehouse table name to DataFrame (freshly built or
read back from storage) and returns the answer table in its stated order.
Joins are inner, fact first; the dimensions are small and get broadcast.
Rounded means are computed from exact decimal sums and counts and rounded
once, half away from zero.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlens.functions.columns import mean_double, rounded_mean

Warehouse = Mapping[str, DataFrame]


def _loans_tracts(w: Warehouse) -> DataFrame:
    return w["fact_loans"].join(w["dim_tract"], "tract_id", "inner")


def _loans_counties(w: Warehouse) -> DataFrame:
    return _loans_tracts(w).join(w["dim_county"].select("county_id", "county_name"),
                                 "county_id", "inner")


def _serious(w: Warehouse) -> DataFrame:
    return (w["fact_delinquency"].where(F.col("delinquency_type") == "90_plus")
            .join(w["dim_county"].select("county_id", "county_name"), "county_id", "inner"))


def county_loan_summary(w: Warehouse) -> DataFrame:
    """Loans and unrounded mean rate, LTV and income per county name."""
    return (_loans_counties(w).groupBy("county_name")
            .agg(F.count(F.lit(1)).alias("total_loans"),
                 mean_double(F.col("rate_orig")).alias("avg_interest_rate"),
                 mean_double(F.col("ltv")).alias("avg_ltv"),
                 mean_double(F.col("income_annual")).alias("avg_income"))
            .orderBy(F.col("total_loans").desc(), F.col("county_name").asc_nulls_last()))


def serious_delinquency_trend(w: Warehouse) -> DataFrame:
    """Unrounded mean 90+ day rate per county name and month."""
    return (_serious(w).groupBy("county_name", "year_month")
            .agg(mean_double(F.col("delinquency_rate")).alias("avg_delinquency"))
            .orderBy(F.col("year_month").asc(), F.col("county_name").asc_nulls_last()))


def rate_by_minority_pct(w: Warehouse) -> DataFrame:
    """Unrounded mean rate per exact tract minority percentage."""
    return (_loans_tracts(w).groupBy("tract_minority_pct")
            .agg(mean_double(F.col("rate_orig")).alias("avg_rate"))
            .orderBy(F.col("tract_minority_pct").asc_nulls_last()))


def ltv_by_poverty(w: Warehouse) -> DataFrame:
    """Loans and mean LTV (2 places) by tract poverty flag."""
    return (_loans_tracts(w).groupBy("area_concentrated_poverty")
            .agg(F.count(F.lit(1)).alias("total_loans"),
                 rounded_mean(F.col("ltv"), 2).alias("avg_ltv"))
            .orderBy(F.col("area_concentrated_poverty").asc_nulls_last()))


def income_by_tract(w: Warehouse) -> DataFrame:
    """Mean income (2 places) and loans per tract code, codes pooled across counties."""
    return (_loans_tracts(w).groupBy("tract_2020")
            .agg(rounded_mean(F.col("income_annual"), 2).alias("avg_income"),
                 F.count(F.lit(1)).alias("total_loans"))
            .orderBy(F.col("avg_income").desc_nulls_first(), F.col("tract_2020").asc()))


def race_mix_by_tract(w: Warehouse) -> DataFrame:
    """Loan counts per tract code and borrower race code."""
    return (w["fact_loans"].join(w["dim_borrower"], "borrower_id", "inner")
            .join(w["dim_tract"], "tract_id", "inner")
            .groupBy("tract_2020", "race1_borr")
            .agg(F.count(F.lit(1)).alias("total_loans"))
            .orderBy(F.col("tract_2020").asc(), F.col("race1_borr").asc_nulls_last()))


def dti_by_poverty(w: Warehouse) -> DataFrame:
    """Mean DTI category (2 places) by tract poverty flag; the code is averaged as a number."""
    return (_loans_tracts(w).groupBy("area_concentrated_poverty")
            .agg(rounded_mean(F.col("dti_cat").cast("decimal(10,0)"), 2)
                 .alias("avg_dti_category")))


def delinquency_by_county_type(w: Warehouse) -> DataFrame:
    """Mean delinquency rate (2 places) per county name and type."""
    return (w["fact_delinquency"]
            .join(w["dim_county"].select("county_id", "county_name"), "county_id", "inner")
            .groupBy("county_name", "delinquency_type")
            .agg(rounded_mean(F.col("delinquency_rate"), 2).alias("avg_delinquency"))
            .orderBy(F.col("county_name").asc_nulls_last(), F.col("delinquency_type").asc()))


def rate_by_poverty(w: Warehouse) -> DataFrame:
    """Mean rate (3 places) by tract poverty flag."""
    return (_loans_tracts(w).groupBy("area_concentrated_poverty")
            .agg(rounded_mean(F.col("rate_orig"), 3).alias("avg_interest_rate")))


def serious_delinquency_ranking(w: Warehouse) -> DataFrame:
    """County names by mean 90+ day rate (2 places), highest first."""
    return (_serious(w).groupBy("county_name")
            .agg(rounded_mean(F.col("delinquency_rate"), 2).alias("avg_90_plus_rate"))
            .orderBy(F.col("avg_90_plus_rate").desc_nulls_first(),
                     F.col("county_name").asc_nulls_last()))


def terms_by_enterprise_poverty(w: Warehouse) -> DataFrame:
    """Mean rate (3 places) and LTV (2 places) per purchaser and poverty flag."""
    return (_loans_tracts(w).groupBy("enterprise_id", "area_concentrated_poverty")
            .agg(rounded_mean(F.col("rate_orig"), 3).alias("avg_rate"),
                 rounded_mean(F.col("ltv"), 2).alias("avg_ltv"))
            .orderBy(F.col("enterprise_id").asc(),
                     F.col("area_concentrated_poverty").asc_nulls_last()))


def county_terms_vs_delinquency(w: Warehouse) -> DataFrame:
    """Mean loan terms beside the mean 90+ day rate per county name.

    The answer equals grouping every (loan, 90+ month) pair of the same
    county by name, but the pairs are never formed: each side is first
    reduced to per-county sums and counts, and the product of pairs is
    restored by weighting each side's sums with the other side's row count.
    Pairs skip a null value, so a loan sum is weighted by the county's month
    rows and a rate sum by the county's loan rows.
    """
    loans = (_loans_tracts(w).groupBy("county_id")
             .agg(F.count(F.lit(1)).alias("loan_rows"),
                  F.sum("ltv").alias("ltv_sum"), F.count("ltv").alias("ltv_n"),
                  F.sum(F.col("dti_cat").cast("decimal(10,0)")).alias("dti_sum"),
                  F.count("dti_cat").alias("dti_n"),
                  F.sum("rate_orig").alias("rate_sum"), F.count("rate_orig").alias("rate_n")))
    months = (w["fact_delinquency"].where(F.col("delinquency_type") == "90_plus")
              .groupBy("county_id")
              .agg(F.count(F.lit(1)).alias("month_rows"),
                   F.sum("delinquency_rate").alias("d_sum"),
                   F.count("delinquency_rate").alias("d_n")))
    names = w["dim_county"].select("county_id", "county_name")
    paired = loans.join(months, "county_id", "inner").join(names, "county_id", "inner")
    m, l = F.col("month_rows"), F.col("loan_rows")

    def pooled(total: str, n: str, weight: F.Column, scale: int, digits: int) -> F.Column:
        # Sums of pairs fit 22 integer digits; casting keeps the quotient's scale high.
        num = F.sum(F.col(total) * weight).cast(f"decimal(24,{scale})")
        den = F.sum(F.col(n) * weight).cast("decimal(20,0)")
        return F.round(F.try_divide(num, den), digits).cast("double")

    return (paired.groupBy("county_name")
            .agg(pooled("ltv_sum", "ltv_n", m, 2, 2).alias("avg_ltv"),
                 pooled("dti_sum", "dti_n", m, 0, 2).alias("avg_dti"),
                 pooled("rate_sum", "rate_n", m, 3, 3).alias("avg_rate"),
                 pooled("d_sum", "d_n", l, 3, 2).alias("avg_90_plus_rate"))
            .orderBy(F.col("avg_90_plus_rate").desc_nulls_first(),
                     F.col("county_name").asc_nulls_last()))


QUESTIONS = {
    "county_loan_summary": county_loan_summary,
    "serious_delinquency_trend": serious_delinquency_trend,
    "rate_by_minority_pct": rate_by_minority_pct,
    "ltv_by_poverty": ltv_by_poverty,
    "income_by_tract": income_by_tract,
    "race_mix_by_tract": race_mix_by_tract,
    "dti_by_poverty": dti_by_poverty,
    "delinquency_by_county_type": delinquency_by_county_type,
    "rate_by_poverty": rate_by_poverty,
    "serious_delinquency_ranking": serious_delinquency_ranking,
    "terms_by_enterprise_poverty": terms_by_enterprise_poverty,
    "county_terms_vs_delinquency": county_terms_vs_delinquency,
}


# Reference SQL of the count-valued question (DuckDB dialect, raw tables as views):
# loans whose ids all resolve are the in-scope loans with a county code, a known
# purchaser and a metro code the lookup knows.
def _facts_sql(body: str) -> str:
    from tractlens.plans.marts import IN_SCOPE_LOANS_SQL
    return ("WITH " + IN_SCOPE_LOANS_SQL + """, facts AS (
  SELECT * FROM scoped
  WHERE state_fips IS NOT NULL AND county_fips IS NOT NULL AND enterprise IN (1, 2)
    AND cbsa_metro_code IN (SELECT cbsa_metro_code FROM metro_lookup)
)
""" + body)


RACE_MIX_BY_TRACT_SQL = _facts_sql("""
SELECT tract_2020, race1_borr, count(*)::BIGINT AS total_loans FROM facts GROUP BY ALL
""")


def long_answers(w: Warehouse) -> DataFrame:
    """All answers as ``question``, ``key_1``, ``key_2``, ``measure`` and ``value``.

    An answer's measures are its totals and averages; its other columns are keys.
    """
    found = []
    for name, question in QUESTIONS.items():
        answer = question(w)
        measures = [c for c in answer.columns if c.startswith(("total_", "avg_"))]
        keys = [F.col(c).cast("string") for c in answer.columns if c not in measures]
        keys += [F.lit(None).cast("string")] * (2 - len(keys))
        found.append(answer.select(
            F.lit(name).alias("question"), keys[0].alias("key_1"), keys[1].alias("key_2"),
            F.explode(F.array(*(F.struct(F.lit(m).alias("measure"),
                                         F.col(m).cast("double").alias("value"))
                                for m in measures))).alias("answer"))
                     .select("question", "key_1", "key_2", "answer.*"))
    out = found[0]
    for df in found[1:]:
        out = out.union(df)
    return out


def compare_answers(scopes: Mapping[str, Warehouse]) -> DataFrame:
    """The answers of several warehouses side by side, one column for each.

    A group is listed if any of them has it. Grouping takes null keys as equal.
    """
    sides = [long_answers(w).withColumn("scope", F.lit(name)) for name, w in scopes.items()]
    both = sides[0]
    for side in sides[1:]:
        both = both.union(side)
    return both.groupBy("question", "key_1", "key_2", "measure").agg(*(
        F.max(F.when(F.col("scope") == name, F.col("value"))).alias(name) for name in scopes))
