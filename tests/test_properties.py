"""Whole-table properties of the jobs on the generated tables."""

import numpy as np
from pyspark.sql import functions as F

from tractlens import jobs
from tractlens.functions.columns import rounded_mean
from tractlens.plans import questions, reports
from tractlens.sources.delinquency import month_columns


def test_lookups_preserve_row_counts(spark, sf01):
    w = jobs.workload(spark, sf01)
    n = w.extract.count()
    assert w.loan_mart.count() == n
    assert w.resolved.count() == n
    assert w.delinquency_mart.count() == w.fact_delinquency.count()


def test_unpivot_gives_every_month_of_every_kept_row(spark, sf01):
    w = jobs.workload(spark, sf01)
    geoids = w.county_keys.select(F.col("county_geoid").alias("fips"))
    expected = 0
    for name in ["delinq_30_89_wide", "delinq_90_plus_wide"]:
        wide = w.raw(name)
        kept = (wide.withColumn("fips", F.regexp_replace("fips_code", r"['\s]", "")
                                .try_cast("long"))
                .join(geoids, "fips", "left_semi").count())
        expected += kept * len(month_columns(wide))
    assert w.fact_delinquency.count() == expected
    assert w.fact_delinquency.select("delinquency_id").distinct().count() == expected


def test_county_terms_vs_delinquency_equals_naive_pairs(spark, sf001):
    w = jobs.workload(spark, sf001)
    t = w.warehouse_tables()
    pairs = (t["fact_loans"].join(t["dim_tract"], "tract_id")
             .join(t["fact_delinquency"].where(F.col("delinquency_type") == "90_plus")
                   .select("county_id", "delinquency_rate"), "county_id")
             .join(t["dim_county"].select("county_id", "county_name"), "county_id"))
    naive = pairs.groupBy("county_name").agg(
        rounded_mean(F.col("ltv"), 2).alias("avg_ltv"),
        rounded_mean(F.col("dti_cat").cast("decimal(10,0)"), 2).alias("avg_dti"),
        rounded_mean(F.col("rate_orig"), 3).alias("avg_rate"),
        rounded_mean(F.col("delinquency_rate"), 2).alias("avg_90_plus_rate"))
    fast = questions.county_terms_vs_delinquency(t)
    assert sorted(map(tuple, naive.collect()), key=repr) == \
        sorted(map(tuple, fast.collect()), key=repr)


def test_county_cohort_ttests_equal_per_county_brute_force(spark, sf001):
    mart = jobs.workload(spark, sf001).loan_mart
    got = {(r["county_name"], r["metric"]): r
           for r in reports.county_cohort_ttests(mart).collect()}
    pdf = mart.select("county_name", "area_concentrated_poverty",
                      F.col("rate_orig").cast("double").alias("rate_orig")).toPandas()
    for county, g in pdf.dropna(subset=["county_name"]).groupby("county_name"):
        a = g.loc[g.area_concentrated_poverty == 1, "rate_orig"].dropna().to_numpy()
        b = g.loc[g.area_concentrated_poverty == 0, "rate_orig"].dropna().to_numpy()
        r = got[(county, "rate_orig")]
        assert (r["n1"], r["n0"]) == (len(a), len(b))
        if len(a) >= 2 and len(b) >= 2:
            sp2 = ((len(a) - 1) * a.var(ddof=1) + (len(b) - 1) * b.var(ddof=1)) / (len(a) + len(b) - 2)
            t = (a.mean() - b.mean()) / np.sqrt(sp2 * (1 / len(a) + 1 / len(b)))
            assert abs(r["t_statistic"] - t) < 1e-9 * max(1.0, abs(t))


def test_exact_median_equals_numpy(spark, sf01):
    rows = jobs.workload(spark, sf01).model_rows()
    got = jobs.analysis.rate_median(rows).first()
    ys = np.array([r[0] for r in rows.select("y").collect()])
    assert got["n"] == len(ys) and abs(got["median_rate"] - np.median(ys)) < 1e-12
