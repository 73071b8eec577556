"""Questions that need a loan's origination record: its month and its 5-digit county code.

``loans`` are the typed loans of the whole country, one row per loan, joined
with their records (see ``sources.loans.with_origination``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractlens.functions.columns import compose_fips, mean_double
from tractlens.sources.delinquency import region_series, series_months

MONTHS_BACK = 12

# Loans are alike when these are equal, the last two in steps of 5 points and 25,000 dollars.
LIKE_COLUMNS = ["enterprise", "month", "purpose_ctf", "term_orig", "dti_cat", "ltv_step",
                "income_step"]


def monthly_rate_vs_delinquency(loans: DataFrame, wide_30_89: DataFrame, wide_90_plus: DataFrame,
                                months_back: int = MONTHS_BACK) -> DataFrame:
    """Loans and mean rate per county and month, beside the delinquency up to a year earlier.

    Loans shrink to a row per county and month before anything meets the
    series. Each of these rows meets its county's whole series, one row, and
    looks up the months before it; a county or month without a rate gives null.
    """
    monthly = (loans.withColumn("county_code",
                                compose_fips(F.col("state_fips"), F.col("county_fips")).cast("int"))
               .where(F.col("month").isNotNull() & F.col("county_code").isNotNull())
               .groupBy("county_code", "month")
               .agg(F.count(F.lit(1)).alias("loans"), mean_double(F.col("rate_orig")).alias("avg_rate")))
    series = {"rate_30_89": wide_30_89, "rate_90_plus": wide_90_plus}
    for name, wide in series.items():
        counties = region_series(wide, "County").select(F.col("fips").alias(f"{name}_fips"),
                                                        F.col("rates").alias(name))
        # Spark takes a series for one number and would send all of them to every task.
        monthly = monthly.join(counties.hint("merge"),
                               F.col("county_code") == F.col(f"{name}_fips"), "left")

    def rates_before(lag: Column) -> Column:
        earlier = F.add_months("month", -lag)
        return F.struct(lag.alias("lag"), *(
            F.get(name, F.array_position(series_months(wide), earlier).cast("int") - 1).alias(name)
            for name, wide in series.items()))

    lags = F.transform(F.sequence(F.lit(0), F.lit(months_back)), rates_before)
    return (monthly.select("county_code", "month", "loans", "avg_rate", F.inline(lags))
            .select("county_code", "month", "lag", "loans", "avg_rate", "rate_30_89",
                    "rate_90_plus"))


def matched_rate_gap(loans: DataFrame) -> DataFrame:
    """Per state, how much more underserved loans pay than loans like them elsewhere.

    Loans are first summed up in cells of like loans, so that cells are joined
    and pairs of loans are never built, and a cell that holds a large share of
    all loans is one row. Loans with a null in a column that counts are left out.
    """
    used = (loans.withColumn("ltv_step", F.floor(F.col("ltv") / 5))
            .withColumn("income_step", F.floor(F.col("income_annual") / 25_000))
            .dropna(subset=[*LIKE_COLUMNS, "rate_orig", "area_concentrated_poverty", "state_fips"]))
    flag = F.col("area_concentrated_poverty")
    others = used.where(flag == 0).groupBy(*LIKE_COLUMNS).agg(
        mean_double(F.col("rate_orig")).alias("other_rate"))
    underserved = used.where(flag == 1).groupBy(*LIKE_COLUMNS, "state_fips").agg(
        F.count(F.lit(1)).alias("n"), mean_double(F.col("rate_orig")).alias("rate"))
    matched = F.when(F.col("other_rate").isNotNull(), F.col("n")).otherwise(0)
    return (underserved.join(others, LIKE_COLUMNS, "left").groupBy("state_fips")
            .agg(F.sum("n").alias("underserved_loans"), F.sum(matched).alias("matched_loans"),
                 F.sum(F.col("n") * (F.col("rate") - F.col("other_rate"))).alias("total_gap"))
            .select("state_fips", "underserved_loans", "matched_loans",
                    F.try_divide("total_gap", "matched_loans").alias("rate_gap")))


def county_names(county_lookup: DataFrame) -> DataFrame:
    """The name of each county by its 5-digit code alone."""
    return county_lookup.groupBy("county_geoid").agg(
        F.min(F.trim("county_name")).alias("county_name"))


def loans_named_by_record(loans: DataFrame, county_lookup: DataFrame) -> DataFrame:
    """Loans without a state code, with the county that their origination record names."""
    return (loans.where(F.col("state_fips").isNull())
            .join(county_names(county_lookup), "county_geoid", "left")
            .select("enterprise", "record_num_sf_ctf", "county_fips", "county_geoid", "county_name"))
