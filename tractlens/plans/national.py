"""Country-wide summaries and per-state statistics over all loans.

National loans are the typed loans of every state, one row per record,
with decimal measures as doubles. Every summary is a grouped aggregate with
map-side combining, so a tract or county holding a large share of all loans
is reduced to one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlens.operators.logistic import margin
from tractlens.operators.ols import ols_fit
from tractlens.operators.ttest import pooled_ttests
from tractlens.plans.analysis import collect_coefficients, rate_ols
from tractlens.plans.marts import model_rows
from tractlens.plans.reports import COHORT_METRICS
from tractlens.sources.delinquency import region_series, series_months

TRACT = ["state_fips", "county_fips", "tract_2020"]
# What a borrower's own finances and the purchaser say about the rate.
FINANCE_TERMS = {"Income ($K)": "income_annual / 1000", "LTV": "ltv", "DTI": "dti_cat",
                 "Enterprise": "enterprise"}


def metro_cohort_gaps(national: DataFrame, metro_lookup: DataFrame) -> DataFrame:
    """Per metro area: loans, underserved share and the rate and LTV gaps."""
    flag = F.col("area_concentrated_poverty")
    agg = (national.where(F.col("cbsa_metro_code").isNotNull()
                          & (F.col("cbsa_metro_code") != 99999))
           .groupBy("cbsa_metro_code")
           .agg(F.count(F.lit(1)).alias("loans"),
                F.count_if(flag == 1).alias("underserved_loans"),
                F.count(flag).alias("_flagged"),
                F.avg(F.when(flag == 1, F.col("rate_orig"))).alias("rate_underserved"),
                F.avg(F.when(flag == 0, F.col("rate_orig"))).alias("rate_other"),
                F.avg(F.when(flag == 1, F.col("ltv"))).alias("_ltv1"),
                F.avg(F.when(flag == 0, F.col("ltv"))).alias("_ltv0")))
    names = metro_lookup.select("cbsa_metro_code",
                                F.trim("cbsa_metro_name").alias("cbsa_metro_name"))
    return (agg.join(names, "cbsa_metro_code", "left")
            .select("cbsa_metro_code", "cbsa_metro_name", "loans", "underserved_loans",
                    F.try_divide(F.col("underserved_loans").cast("double"), F.col("_flagged"))
                    .alias("underserved_share"),
                    "rate_underserved", "rate_other",
                    (F.col("rate_underserved") - F.col("rate_other")).alias("rate_gap"),
                    (F.col("_ltv1") - F.col("_ltv0")).alias("ltv_gap")))


def national_county_loan_summary(national: DataFrame, county_lookup: DataFrame) -> DataFrame:
    """Per (state, county) code of the country: loans and mean rate, LTV and income."""
    agg = (national.where(F.col("state_fips").isNotNull() & F.col("county_fips").isNotNull())
           .groupBy("state_fips", "county_fips")
           .agg(F.count(F.lit(1)).alias("total_loans"),
                F.avg("rate_orig").alias("avg_interest_rate"), F.avg("ltv").alias("avg_ltv"),
                F.avg("income_annual").alias("avg_income")))
    names = county_lookup.select("state_fips", "county_fips",
                                 F.trim("county_name").alias("county_name"), "state_abbr")
    return agg.join(names, ["state_fips", "county_fips"], "left").select(
        "state_fips", "county_fips", "county_name", "state_abbr", "total_loans",
        "avg_interest_rate", "avg_ltv", "avg_income")


def national_tract_summary(national: DataFrame) -> DataFrame:
    """Per county-qualified tract of the country: loans, mean income and rate."""
    return (national.where(F.col("state_fips").isNotNull() & F.col("county_fips").isNotNull()
                           & F.col("tract_2020").isNotNull())
            .groupBy("state_fips", "county_fips", "tract_2020")
            .agg(F.count(F.lit(1)).alias("total_loans"),
                 F.avg("income_annual").alias("avg_income"),
                 F.avg("rate_orig").alias("avg_rate"),
                 F.count_if(F.col("area_concentrated_poverty") == 1).alias("underserved_loans")))


def state_cohort_ttests(national: DataFrame) -> DataFrame:
    """The four cohort t-tests per state, all states in one aggregate pass."""
    return pooled_ttests(national.where(F.col("state_fips").isNotNull()),
                         "area_concentrated_poverty", COHORT_METRICS, ["state_fips"])


def state_rate_ols(national: DataFrame) -> DataFrame:
    """The rate regression per state; unfit states (too few rows, rank-deficient) drop out."""
    rows = model_rows(national.where(F.col("state_fips").isNotNull()), keep=("state_fips",))
    fit = rate_ols(rows, ["state_fips"])
    return fit.where(F.col("reason").isNull()).select(
        "state_fips", "position", "term", "n", "coefficient", "std_error", "t_statistic",
        "p_value")


def finance_rows(national: DataFrame) -> DataFrame:
    """Complete cases of the finance model: the tract, ``y`` (the rate) and a column per term."""
    complete = national.dropna(subset=[*TRACT, "rate_orig", "income_annual", "ltv", "dti_cat",
                                       "enterprise"])
    return complete.select(*TRACT, F.col("rate_orig").cast("double").alias("y"), *(
        F.expr(f"cast({term} as double)").alias(f"x{i}")
        for i, term in enumerate(FINANCE_TERMS.values())))


def tract_unexplained_rate(rows: DataFrame) -> DataFrame:
    """Mean of what a national fit on borrowers' finances leaves unexplained, per tract.

    ``rows`` are ``finance_rows``, read once for the fit and once for the
    residuals, which go straight into each tract's mean and spread. Without a
    unique fit there are no rows, and the reason is logged.
    """
    terms = [f"x{i}" for i in range(len(FINANCE_TERMS))]
    found = collect_coefficients(ols_fit(rows, "y", terms, ["Intercept", *FINANCE_TERMS]))
    if found is None:
        rows, found = rows.limit(0), [0.0] * (len(terms) + 1)
    residual = F.col("y") - margin(found[0], found[1:], terms)
    spread = F.try_divide(F.stddev_samp(residual), F.sqrt(F.count(F.lit(1))))
    return rows.groupBy(*TRACT).agg(
        F.count(F.lit(1)).alias("loans"), F.avg("y").alias("avg_rate"),
        F.avg(residual).alias("avg_residual"), spread.alias("std_error"))


def county_delinquency_vs_state(series: dict[str, DataFrame]) -> DataFrame:
    """Every rated county month beside its state's and the nation's rate of the same month.

    ``series`` maps each delinquency type to its wide table. A county belongs
    to the state whose code is its own without the last three digits.
    """
    found = []
    for kind, wide in series.items():
        series = {level: region_series(rows, name).withColumnRenamed("rates", f"{level}_rates")
                  for level, name, rows in (
                      ("county", "County", wide), ("state", "State", wide),
                      ("national", "National", wide.where(F.trim("fips_code") == "-----")))}
        counties = (series["county"].where(F.col("fips").isNotNull())
                    .withColumnRenamed("fips", "county_code")
                    .withColumn("fips", F.expr("county_code div 1000")))
        # Regions meet as whole series, one row each, and are parted into months last.
        found.append(counties.join(series["state"], "fips", "left")
                     .join(F.broadcast(series["national"].drop("fips")), F.lit(True), "left")
                     .select("county_code", "state_rates", "national_rates",
                             F.posexplode("county_rates").alias("place", "county_rate"))
                     .where(F.col("county_rate").isNotNull())
                     .select("county_code", F.get(series_months(wide), "place").alias("year_month"),
                             "county_rate", F.get("state_rates", "place").alias("state_rate"),
                             F.get("national_rates", "place").alias("national_rate"),
                             F.lit(kind).alias("delinquency_type")))
    both = found[0]
    for other in found[1:]:
        both = both.unionByName(other)

    def gap(level: str) -> F.Column:
        return (F.col("county_rate") - F.col(level)).cast("decimal(7,3)")

    return both.select(
        "delinquency_type", F.col("county_code").cast("int").alias("county_code"), "year_month",
        "county_rate", "state_rate", "national_rate", gap("state_rate").alias("gap_to_state"),
        gap("national_rate").alias("gap_to_nation"))


def approx_rate_percentiles_by_cohort(mart: DataFrame,
                                      ps=(0.1, 0.25, 0.5, 0.75, 0.9),
                                      accuracy: int = 10_000) -> DataFrame:
    """Rate percentiles per cohort from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded summary per task and merges them,
    with rank error at most n / accuracy (here 0.0001 n); each answer is one
    of the data's values and the answers are monotone in p.
    """
    rows = mart.where(F.col("underserved").isNotNull() & F.col("rate_orig").isNotNull())
    arr = F.percentile_approx(F.col("rate_orig").cast("double"), list(ps), accuracy)
    agg = rows.groupBy("underserved").agg(F.count(F.lit(1)).alias("n"), arr.alias("_q"))
    return agg.select("underserved", F.posexplode("_q").alias("_i", "rate"), "n").select(
        "underserved", F.element_at(F.array(*[F.lit(float(p)) for p in ps]),
                                    F.col("_i") + 1).alias("p"), "n", "rate")


def approx_distinct_tracts_by_county(loaded: DataFrame) -> DataFrame:
    """Distinct tract codes with loans per county of the country, within 5%.

    The count is exact. Distinct (county, tract) pairs are bounded by the
    number of census tracts, not by loans, so Spark's two-level distinct
    aggregate (first per county and tract, combined map-side, then per
    county) is no more costly than sketches. A HyperLogLog sketch, by
    contrast, cannot keep its 5% bound for the many counties with only a
    handful of tracts.
    """
    return (loaded.where(F.col("state_fips").isNotNull() & F.col("county_fips").isNotNull())
            .groupBy("state_fips", "county_fips")
            .agg(F.count(F.lit(1)).alias("loans"),
                 F.count_distinct("tract_2020").alias("distinct_tracts")))


def approx_rate_median_by_state(national: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median rate per state from a mergeable quantile sketch (rank error <= n / accuracy)."""
    return (national.where(F.col("state_fips").isNotNull() & F.col("rate_orig").isNotNull())
            .groupBy("state_fips")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx(F.col("rate_orig").cast("double"), 0.5, accuracy)
                 .alias("median_rate")))
