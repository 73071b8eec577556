"""Extracts, national summaries and display tables against plain computations."""

import numpy as np
import pytest

from tests.helpers import raw_loans
from tractlens import jobs
from tractlens.plans import quality, reports
from tractlens.plans.marts import FEATURES, model_rows

PROFILE = ["race1_borr", "ethnicity_borr", "sex_borr", "age_borr_cat", "fthb"]
TEST_COLUMNS = ("metric string, mean0 double, mean1 double, difference double, "
                "t_statistic double, p_value double")


def test_borrower_extract_keeps_each_loan_with_its_profile(spark, sf001):
    key = ["enterprise", "record_num_sf_ctf"]
    loaded = jobs.loan_file_load(spark, sf001).toPandas()
    wanted = loaded[(loaded.state_fips == 17) & (loaded.cbsa_metro_code == 16980)]
    wanted = wanted.drop_duplicates(key)[key + PROFILE]
    found = jobs.borrower_extract_build(spark, sf001).toPandas()
    assert list(found.columns) == key + PROFILE and len(found) == len(wanted) > 0
    as_sets = [set(map(tuple, df.astype("float64").fillna(-1.0).to_numpy().tolist()))
               for df in (found, wanted)]
    assert as_sets[0] == as_sets[1]


def test_delinquency_extract_holds_the_counties_of_the_loans(spark, sf001):
    w = jobs.workload(spark, sf001)
    loans = w.extract.select("state_fips", "county_fips").distinct().toPandas().dropna()
    counties = set((loans.state_fips * 1000 + loans.county_fips).astype(int))
    found = jobs.delinquency_extract_build(spark, sf001)
    for kind, name in (("30_89", "delinq_30_89_wide"), ("90_plus", "delinq_90_plus_wide")):
        wide = w.raw(name).toPandas()
        wide.columns = [c.strip().lower() for c in wide.columns]
        code = next(c for c in wide.columns if "fips" in c)
        region = next(c for c in wide.columns if c.replace("_", "") == "regiontype")
        codes = wide.loc[wide[region] == "County", code].astype(str).str.replace(r"\D", "",
                                                                                 regex=True)
        wanted = sorted(int(c) for c in codes if c and int(c) in counties)
        rows = found.where(found.delinquency_type == kind).select("fips").collect()
        assert sorted(int(r["fips"]) for r in rows) == wanted and wanted


def test_significance_table_is_written_for_reading(spark):
    tests = spark.createDataFrame(
        [("rate_orig", 6.005, 6.5, 0.4951, 12.34567, 0.000123456),
         ("income_annual", 1234567.891, -0.5, -1234568.3914, -2.0, 0.001),
         ("ltv", 80.0, None, None, None, None)], TEST_COLUMNS)
    assert sorted(tuple(r) for r in reports.cohort_significance(tests).collect()) == [
        ("Borrower Income ($)", "1234567.89", "-0.50", "-1234568.391", "-2.000", "1.00e-03", "No"),
        ("Interest Rate (%)", "6.01", "6.50", "0.495", "12.346", "1.23e-04", "Yes ***"),
        ("LTV Ratio (%)", "80.00", None, None, None, None, "No")]


def test_regression_table_rounds_and_marks_terms(spark):
    fit = spark.createDataFrame(
        [(0, "Intercept", 5.0, 0.1, 50.0, 0.0), (1, "Income ($K)", 0.1234567, 0.0000149, 3.45678, 5e-4),
         (2, "LTV", -0.5, 0.25, -2.0, 0.009), (3, "DTI", 0.5, 0.25, 2.0, 0.049),
         (4, "Minority %", 0.5, 0.25, 2.0, 0.05)],
        "position int, term string, coefficient double, std_error double, t_statistic double, "
        "p_value double").selectExpr("*", "0.5D as r2", "100L as n")
    assert [tuple(r) for r in reports.regression_table(fit).orderBy("position").collect()] == [
        (1, "Income ($K)", 0.12346, 0.00001, 3.457, 5e-4, "Yes ***", 0.5, 100),
        (2, "LTV", -0.5, 0.25, -2.0, 0.009, "Yes **", 0.5, 100),
        (3, "DTI", 0.5, 0.25, 2.0, 0.049, "Yes *", 0.5, 100),
        (4, "Minority %", 0.5, 0.25, 2.0, 0.05, "No", 0.5, 100)]


@pytest.fixture(scope="module")
def national(spark, sf001):
    loans = jobs.loan_file_load(spark, sf001).toPandas()
    loans = loans.drop_duplicates(["enterprise", "record_num_sf_ctf"])
    measures = ["rate_orig", "ltv", "income_annual"]
    return loans.astype({m: "float64" for m in measures})


def near(found, wanted):
    return found is None and np.isnan(wanted) or found == pytest.approx(wanted, rel=1e-9)


def test_national_summaries(spark, sf001, national):
    key = ["state_fips", "county_fips"]
    found = {tuple(r[k] for k in key): r
             for r in jobs.national_county_loan_summary(spark, sf001).collect()}
    groups = dict(list(national.dropna(subset=key).groupby(key)))
    assert found.keys() == groups.keys()
    for name, group in groups.items():
        row = found[name]
        assert row["total_loans"] == len(group)
        assert near(row["avg_interest_rate"], group.rate_orig.mean())
        assert near(row["avg_ltv"], group.ltv.mean())
        assert near(row["avg_income"], group.income_annual.mean())

    key.append("tract_2020")
    found = {tuple(r[k] for k in key): r
             for r in jobs.national_tract_summary(spark, sf001).collect()}
    groups = dict(list(national.dropna(subset=key).groupby(key)))
    assert found.keys() == groups.keys()
    for name, group in groups.items():
        row = found[name]
        assert row["total_loans"] == len(group)
        assert row["underserved_loans"] == (group.area_concentrated_poverty == 1).sum()
        assert near(row["avg_rate"], group.rate_orig.mean())
        assert near(row["avg_income"], group.income_annual.mean())


def test_state_regressions_equal_least_squares(spark, sf001):
    w = jobs.workload(spark, sf001)
    loans = model_rows(w.national_doubles(), ["state_fips"]).toPandas()
    found = jobs.state_rate_ols(spark, sf001).toPandas()
    fitted = 0
    for state, group in loans.dropna(subset=["state_fips"]).groupby("state_fips"):
        design = np.column_stack([np.ones(len(group)), group[FEATURES]])
        terms = found[found.state_fips == state].sort_values("position")
        scaled = design / np.maximum(np.abs(design).max(axis=0), 1e-12)
        if len(group) <= 8 or np.linalg.matrix_rank(scaled) < 8:
            assert terms.empty
            continue
        solved = np.linalg.lstsq(design, group["y"], rcond=None)[0]
        np.testing.assert_allclose(terms["coefficient"], solved, rtol=1e-5, atol=1e-8)
        fitted += 1
    assert fitted


def test_repeated_keys_keep_their_types_apart(spark):
    table = spark.createDataFrame([("a,b", "c"), ("a", "b,c"), (None, "x"), (None, "x")],
                                  "one string, two string")
    assert [tuple(r) for r in quality.repeated_keys([(table, "t", ["one", "two"])]).collect()] == [
        ("t", "one,two", "null,x", 2)]


def test_repeated_records_are_set_aside_whatever_their_headers(spark):
    loans = raw_loans(spark, [dict(record_num_sf_ctf=n) for n in (1, 1, 2, None, None)])
    loans = loans.withColumnsRenamed({"enterprise": " Enterprise", "record_num_sf_ctf":
                                      "Record_Num_SF_CTF "})
    repeated = quality.duplicate_records([loans], 17, 16980)
    kept = quality.rows_of_records(loans, repeated)
    assert kept.columns == loans.columns
    assert sorted(str(r["Record_Num_SF_CTF "]) for r in kept.collect()) == ["1", "1", "None", "None"]


def test_rows_of_other_records_are_left_out_before_the_shuffle(spark):
    loans = raw_loans(spark, [dict(record_num_sf_ctf=n % 900) for n in range(1000)])
    repeated = quality.repeated_records([loans])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if they were many
    try:
        kept = quality.rows_of_records(loans, repeated)
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert plan.index("SortMergeJoin") < plan.index("Exchange") < plan.index("BroadcastHashJoin")
        assert sorted(r["record_num_sf_ctf"] for r in kept.collect()) == sorted([*range(100)] * 2)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
