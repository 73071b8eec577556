"""Report datasets: the tables behind each dashboard view.

Each function takes the loan mart and/or the delinquency mart and returns a
small aggregate. Rows with a null group label are left out, as the reports
show labelled groups only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractlens.functions.columns import (fixed, mean_double, scientific, significance_stars,
                                         thousands)
from tractlens.operators.aggregates import equal_width_bins, exact_percentiles, pivot_mean
from tractlens.operators.ttest import pooled_ttests
from tractlens.schemas import COHORT_LABELS

COHORT_METRICS = ["rate_orig", "ltv", "dti_cat", "income_annual"]
# Display names of the four compared metrics.
METRIC_LABELS = {
    "rate_orig": "Interest Rate (%)",
    "ltv": "LTV Ratio (%)",
    "dti_cat": "DTI Category",
    "income_annual": "Borrower Income ($)",
}


def overview_kpis(mart: DataFrame) -> DataFrame:
    """Headline counts in one pass: loans, tract codes, counties and underserved figures."""
    poor = F.col("area_concentrated_poverty") == 1
    return mart.agg(
        F.count(F.lit(1)).alias("total_loans"),
        F.count_distinct("tract_2020").alias("tract_codes"),
        F.count_distinct("county_name").alias("counties"),
        F.count_distinct(F.when(poor, F.col("tract_2020"))).alias("underserved_tract_codes"),
        F.count_if(poor).alias("underserved_loans"),
    ).withColumn("underserved_pct",
                 F.try_divide(F.col("underserved_loans") * 100.0, F.col("total_loans")))


def loan_volume_by_county(mart: DataFrame) -> DataFrame:
    """Loans per named county, smallest first."""
    return (mart.where(F.col("county_name").isNotNull()).groupBy("county_name")
            .agg(F.count(F.lit(1)).alias("loans"))
            .orderBy(F.col("loans").asc(), F.col("county_name").asc()))


def underserved_share(mart: DataFrame) -> DataFrame:
    """Loans and share per cohort label; shares of labelled loans add up to 1."""
    labelled = mart.where(F.col("underserved").isNotNull())
    total = labelled.select(F.count(F.lit(1))).scalar()
    return (labelled.groupBy("underserved").agg(F.count(F.lit(1)).alias("loans"))
            .withColumn("share", F.col("loans") / total))


def cohort_means(mart: DataFrame) -> DataFrame:
    """Mean rate, LTV, DTI category and income per cohort, in long form."""
    wide = (mart.where(F.col("underserved").isNotNull()).groupBy("underserved")
            .agg(*[mean_double(F.col(m)).alias(m) for m in COHORT_METRICS]))
    return wide.unpivot(["underserved"], COHORT_METRICS, "metric", "mean")


def rate_distribution(mart: DataFrame, bins: int = 50) -> DataFrame:
    """Rate histogram per cohort on shared equal-width bins from min to max."""
    rows = mart.where(F.col("rate_orig").isNotNull() & F.col("underserved").isNotNull())
    return (equal_width_bins(rows, "rate_orig", bins)
            .groupBy("underserved", "bin")
            .agg(F.first("bin_low").alias("bin_low"), F.first("bin_high").alias("bin_high"),
                 F.count(F.lit(1)).alias("loans")))


def cohort_ttests(mart: DataFrame) -> DataFrame:
    """Pooled-variance t-tests of underserved (flag 1) against other (flag 0) loans."""
    return pooled_ttests(mart, "area_concentrated_poverty", COHORT_METRICS)


def cohort_significance(tests: DataFrame) -> DataFrame:
    """Display form of the t-tests: fixed decimals, scientific p, strict star label."""
    labels = F.create_map(*[x for k, v in METRIC_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return tests.select(
        labels[F.col("metric")].alias("metric"),
        fixed(F.col("mean0"), 2).alias("non_underserved"),
        fixed(F.col("mean1"), 2).alias("underserved"),
        fixed(F.col("difference"), 3).alias("difference"),
        fixed(F.col("t_statistic"), 3).alias("t_statistic"),
        scientific(F.col("p_value"), 2).alias("p_value"),
        significance_stars(F.col("p_value"), "strict").alias("significant"),
    )


def dashboard_value_labels(kpis: DataFrame, means: DataFrame) -> DataFrame:
    """Texts of the four overview cards and of the bars that compare the cohorts.

    ``kpis`` and ``means`` are ``overview_kpis`` and ``cohort_means``. There are
    always four cards and eight bars; a bar without a mean has a null text.
    """
    cards = {"Total Loans": thousands(F.col("total_loans")),
             "Census Tracts": thousands(F.col("tract_codes")),
             "Counties": F.col("counties").cast("string"),
             "Underserved Tracts": F.col("underserved_tract_codes").cast("string")}
    texts = F.array(*(F.struct(F.lit("card").alias("panel"), F.lit(label).alias("label"),
                               F.lit(None).cast("string").alias("cohort"), text.alias("text"))
                      for label, text in cards.items()))
    bars = kpis.select(F.explode(F.array(*(
        F.struct(F.lit(cohort).alias("underserved"), F.lit(metric).alias("metric"),
                 F.lit(label).alias("label"))
        for cohort in COHORT_LABELS.values() for metric, label in METRIC_LABELS.items())))
        .alias("bar")).select("bar.*").join(means, ["underserved", "metric"], "left")
    text = F.when(F.col("metric") == "income_annual", thousands(F.col("mean"), unit="$")).otherwise(
        fixed(F.col("mean"), 2))
    return kpis.select(F.explode(texts).alias("card")).select("card.*").union(
        bars.select(F.lit("bar"), "label", "underserved", text))


def county_options(delinquency_mart: DataFrame) -> DataFrame:
    """Sorted county names that have 90+ day rows."""
    return (delinquency_mart.where((F.col("delinquency_type") == "90_plus")
                                   & F.col("county_name").isNotNull())
            .select("county_name").distinct().orderBy("county_name"))


def default_counties(county_lookup: DataFrame, state_fips: int = 17,
                     county_fips: Sequence[int] = (31, 43, 197)) -> list[str]:
    """Names the lookup gives the default counties (a three-row lookup read)."""
    rows = (county_lookup.where((F.col("state_fips") == state_fips)
                                & F.col("county_fips").isin(list(county_fips)))
            .select(F.trim("county_name").alias("n")).collect())
    return sorted(r["n"] for r in rows)


def delinquency_series(delinquency_mart: DataFrame, counties: Sequence[str]) -> DataFrame:
    """Monthly rates of both types for the chosen counties; an empty list gives no rows."""
    return (delinquency_mart.where(F.col("county_name").isin(list(counties)))
            .select("delinquency_type", "county_name", "year_month", "delinquency_rate")
            .orderBy("delinquency_type", "county_name", "year_month"))


def delinquency_heatmap(delinquency_mart: DataFrame, counties: Sequence[str]) -> DataFrame:
    """Mean 90+ day rate per chosen county and calendar year."""
    return (delinquency_mart.where((F.col("delinquency_type") == "90_plus")
                                   & F.col("county_name").isin(list(counties)))
            .groupBy("county_name", F.year("year_month").alias("year"))
            .agg(F.avg("delinquency_rate").alias("mean_rate")))


def delinquency_heatmap_matrix(delinquency_mart: DataFrame, counties: Sequence[str] | None,
                               years: Sequence[int]) -> DataFrame:
    """The heatmap as a county-by-year matrix of mean 90+ day rates.

    Without a list of names all named counties with a rate are shown.
    """
    chosen = F.lit(True) if counties is None else F.col("county_name").isin(list(counties))
    rows = (delinquency_mart.where((F.col("delinquency_type") == "90_plus") & chosen
                                   & F.col("county_name").isNotNull()
                                   & F.col("delinquency_rate").isNotNull())
            .withColumn("year", F.year("year_month")))
    return pivot_mean(rows, ["county_name"], "year", "delinquency_rate", years)


def delinquency_year_over_year(delinquency_mart: DataFrame) -> DataFrame:
    """Mean 90+ day rate per county name and year, with the change from the prior year.

    ``change`` is null for a county's first year, for a year whose previous
    calendar year is absent, and when either mean is null. The lag runs over
    one county's yearly means, a handful of rows, after the aggregate.
    """
    yearly = (delinquency_mart.where((F.col("delinquency_type") == "90_plus")
                                     & F.col("county_name").isNotNull())
              .groupBy("county_name", F.year("year_month").alias("year"))
              .agg(F.avg("delinquency_rate").alias("mean_rate")))
    w = Window.partitionBy("county_name").orderBy("year")
    prev_year, prev_rate = F.lag("year").over(w), F.lag("mean_rate").over(w)
    return yearly.select(
        "county_name", "year", "mean_rate",
        F.when(prev_year == F.col("year") - 1, F.col("mean_rate") - prev_rate).alias("change"))


def county_cohort_ttests(mart: DataFrame) -> DataFrame:
    """The four underserved-versus-other t-tests within each named county, in one pass."""
    return pooled_ttests(mart.where(F.col("county_name").isNotNull()),
                         "area_concentrated_poverty", COHORT_METRICS, ["county_name"])


def regression_table(fit: DataFrame) -> DataFrame:
    """The seven non-intercept terms, rounded for display, with R² and N on every row."""
    return fit.where(F.col("position") > 0).select(
        "position", F.col("term").alias("variable"),
        F.round("coefficient", 5).alias("coefficient"),
        F.round("std_error", 5).alias("std_error"),
        F.round("t_statistic", 3).alias("t_statistic"),
        "p_value",
        significance_stars(F.col("p_value"), "table").alias("significant"),
        "r2", "n")


def enterprise_comparison(mart: DataFrame) -> DataFrame:
    """Four means and the rated-loan count per purchaser and cohort."""
    return (mart.where(F.col("enterprise_name").isNotNull() & F.col("underserved").isNotNull())
            .groupBy("enterprise_name", "underserved")
            .agg(mean_double(F.col("rate_orig")).alias("avg_rate"),
                 mean_double(F.col("ltv")).alias("avg_ltv"),
                 mean_double(F.col("dti_cat")).alias("avg_dti"),
                 mean_double(F.col("income_annual")).alias("avg_income"),
                 F.count("rate_orig").alias("count")))


def county_risk_profile(mart: DataFrame, delinquency_mart: DataFrame) -> DataFrame:
    """Per county name: underserved share, mean terms, rated loans and mean 90+ rate.

    Both sides are aggregated to one row per county before the join, so only
    county-level rows are shuffled; rows with any null are then dropped.
    """
    loans = (mart.where(F.col("county_name").isNotNull()).groupBy("county_name")
             .agg(mean_double(F.col("area_concentrated_poverty")).alias("pct_underserved"),
                  mean_double(F.col("rate_orig")).alias("avg_rate"),
                  mean_double(F.col("ltv")).alias("avg_ltv"),
                  mean_double(F.col("dti_cat")).alias("avg_dti"),
                  mean_double(F.col("income_annual")).alias("avg_income"),
                  F.count("rate_orig").alias("total_loans")))
    delinquency = (delinquency_mart.where(F.col("delinquency_type") == "90_plus")
                   .groupBy("county_name")
                   .agg(F.avg("delinquency_rate").alias("avg_90_delinq")))
    return loans.join(delinquency, "county_name", "left").dropna()


def rate_distribution_by_minority(mart: DataFrame,
                                  edges: Sequence[float] = (0, 20, 40, 60, 80, 100)) -> DataFrame:
    """Rate mean and percentiles per band of tract minority percentage."""
    rows = mart.where(F.col("rate_orig").isNotNull() & F.col("tract_minority_pct").isNotNull())
    pct = F.col("tract_minority_pct")
    band = None
    for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
        last = i == len(edges) - 2
        cond = (pct >= lo) & ((pct <= hi) if last else (pct < hi))
        label = f"{_num(lo)}-{_num(hi)}"
        band = F.when(cond, label) if band is None else band.when(cond, label)
    banded = rows.withColumn("band", band).where(F.col("band").isNotNull())
    pcts = exact_percentiles(banded, ["band"], "rate_orig", [0.1, 0.25, 0.5, 0.75, 0.9],
                             ["p10", "p25", "p50", "p75", "p90"], with_mean=True)
    return pcts.select("band", F.col("n").alias("loans"), F.col("mean").alias("mean_rate"),
                       "p10", "p25", "p50", "p75", "p90")


def _num(x: float) -> str:
    return str(int(x)) if float(x).is_integer() else str(x)


def leverage_by_demographic(fact_loans: DataFrame, dim_borrower: DataFrame,
                            attr: str = "race1_borr") -> DataFrame:
    """LTV and DTI category distribution per value of one borrower attribute."""
    rows = fact_loans.join(dim_borrower, "borrower_id", "inner").select(
        F.col(attr).alias("attr_value"), "ltv", "dti_cat")
    long = rows.unpivot(["attr_value"], [F.col("ltv").cast("decimal(12,2)").alias("ltv"),
                                         F.col("dti_cat").cast("decimal(12,2)").alias("dti_cat")],
                        "metric", "value")
    pcts = exact_percentiles(long, ["attr_value", "metric"], "value", [0.25, 0.5, 0.75],
                             ["p25", "median", "p75"], with_mean=True)
    return pcts.select("attr_value", "metric", F.col("n").alias("loans"), "mean", "p25",
                       "median", "p75")


def lending_activity_by_area(mart: DataFrame) -> DataFrame:
    """Loans per county-qualified tract, for a map of lending activity."""
    return (mart.where(F.col("county_fips").isNotNull())
            .groupBy("county_fips", "tract_2020")
            .agg(F.first("county_name", ignorenulls=True).alias("county_name"),
                 F.count(F.lit(1)).alias("loans"),
                 F.count_if(F.col("area_concentrated_poverty") == 1).alias("underserved_loans"),
                 mean_double(F.col("rate_orig")).alias("avg_rate")))


def delinquency_by_underserved(profile: DataFrame) -> DataFrame:
    """Counties banded 'High' when their underserved share is above the median."""
    pct = exact_percentiles(profile, [], "pct_underserved", [0.5], ["median"])
    median = pct.select("median").scalar()
    return profile.select(
        "county_name", "pct_underserved", "avg_90_delinq",
        F.when(F.col("pct_underserved") > median, "High").otherwise("Low").alias("band"))


# Reference SQL of the count-valued report datasets (DuckDB dialect).
def _with_mart(body: str) -> str:
    from tractlens.plans.marts import IN_SCOPE_LOANS_SQL
    return "WITH " + IN_SCOPE_LOANS_SQL + body


LOAN_VOLUME_BY_COUNTY_SQL = _with_mart("""
SELECT county_name, count(*)::BIGINT AS loans FROM mart
WHERE county_name IS NOT NULL GROUP BY county_name
""")

UNDERSERVED_SHARE_SQL = _with_mart("""
SELECT underserved, count(*)::BIGINT AS loans,
       count(*)::DOUBLE / (SELECT count(*) FROM mart WHERE underserved IS NOT NULL) AS share
FROM mart WHERE underserved IS NOT NULL GROUP BY underserved
""")

OVERVIEW_KPIS_SQL = _with_mart("""
SELECT count(*)::BIGINT AS total_loans,
       count(DISTINCT tract_2020)::BIGINT AS tract_codes,
       count(DISTINCT county_name)::BIGINT AS counties,
       count(DISTINCT CASE WHEN area_concentrated_poverty = 1 THEN tract_2020 END)::BIGINT
         AS underserved_tract_codes,
       count(*) FILTER (WHERE area_concentrated_poverty = 1)::BIGINT AS underserved_loans,
       CASE WHEN count(*) > 0 THEN
         (count(*) FILTER (WHERE area_concentrated_poverty = 1)) * 100.0::DOUBLE / count(*)
       END AS underserved_pct
FROM mart
""")
