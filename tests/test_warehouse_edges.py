from pyspark.sql import functions as F

from tests.helpers import county_lookup, metro_lookup, typed_loans
from tractlens.plans import marts, questions, quality
from tractlens.plans import warehouse as wh


def build(spark, rows, lookup=None):
    loans = typed_loans(spark, rows)
    lookup = lookup or county_lookup(spark)
    states = wh.dim_state(loans, lookup)
    counties = wh.county_keys(loans, states, lookup)
    tracts = wh.tract_keys(loans, counties)
    borrowers = wh.dim_borrower(loans)
    cbsas = wh.dim_cbsa(loans, metro_lookup(spark))
    resolved = wh.resolved_loans(loans, wh.dim_enterprise(spark), borrowers, counties, tracts,
                                 cbsas)
    tables = {"dim_state": states, "dim_cbsa": cbsas, "dim_enterprise": wh.dim_enterprise(spark),
              "dim_county": wh.dim_county(counties), "dim_tract": wh.dim_tract(tracts),
              "dim_borrower": borrowers, "fact_loans": wh.fact_loans(resolved)}
    return loans, counties, tracts, resolved, tables


def test_tract_code_in_two_counties_stays_apart(spark):
    _, _, tracts, _, t = build(spark, [
        dict(record_num_sf_ctf=1, county_fips=31, tract_2020=500),
        dict(record_num_sf_ctf=2, county_fips=43, tract_2020=500)])
    assert t["fact_loans"].count() == 2
    assert tracts.count() == 2
    assert questions.income_by_tract(t).count() == 1


def test_conflicting_tract_attributes_keep_the_majority(spark):
    loans = typed_loans(spark, [
        dict(record_num_sf_ctf=1, tract_minority_pct=30.0),
        dict(record_num_sf_ctf=2, tract_minority_pct=30.0),
        dict(record_num_sf_ctf=3, tract_minority_pct=10.0)])
    conflicts = quality.tract_attribute_conflicts(wh.tract_attribute_sets(loans)).collect()
    kept = {float(r["tract_minority_pct"]): r["kept"] for r in conflicts}
    assert kept == {30.0: True, 10.0: False}


def test_tie_goes_to_lowest_attributes_nulls_last(spark):
    loans = typed_loans(spark, [
        dict(record_num_sf_ctf=1, tract_minority_pct=None, tract_income_med=None,
             tract_income_ratio=None, area_concentrated_poverty=None, area_high_opp=None),
        dict(record_num_sf_ctf=2, tract_minority_pct=50.0)])
    sets = wh.tract_attribute_sets(loans).where("choice = 1").collect()
    assert float(sets[0]["tract_minority_pct"]) == 50.0


def test_null_profile_attribute_gets_a_borrower_id(spark):
    _, _, _, resolved, t = build(spark, [dict(record_num_sf_ctf=1, sex_borr=None),
                                         dict(record_num_sf_ctf=2)])
    assert resolved.where(F.col("borrower_id").isNull()).count() == 0
    first = t["dim_borrower"].orderBy("borrower_id").first()
    assert first["sex_borr"] is None


def test_null_flag_is_its_own_group_and_dropped_from_labels(spark):
    rows = [dict(record_num_sf_ctf=1, tract_2020=1, area_concentrated_poverty=1),
            dict(record_num_sf_ctf=2, tract_2020=2, area_concentrated_poverty=0),
            dict(record_num_sf_ctf=3, tract_2020=3, area_concentrated_poverty=None)]
    loans, counties, tracts, _, t = build(spark, rows)
    assert questions.ltv_by_poverty(t).count() == 3
    mart = marts.loan_mart(wh.loan_extract(loans), tracts, county_lookup(spark))
    from tractlens.plans import reports
    assert reports.cohort_means(mart).select("underserved").distinct().count() == 2
    kpi = reports.overview_kpis(mart).first()
    assert abs(kpi["underserved_pct"] - 100 / 3) < 1e-12
    profile = mart.agg(F.avg("area_concentrated_poverty")).first()[0]
    assert profile == 0.5


def test_ids_do_not_depend_on_partitioning(spark):
    rows = [dict(record_num_sf_ctf=i, county_fips=31 + 2 * (i % 3), tract_2020=100 + i % 5,
                 race1_borr=1 + i % 4) for i in range(60)]
    loans = typed_loans(spark, rows)
    lookup = county_lookup(spark)

    def ids(df):
        states = wh.dim_state(df, lookup)
        counties = wh.county_keys(df, states, lookup)
        tracts = wh.tract_keys(df, counties)
        return (sorted(map(tuple, counties.collect())), sorted(map(tuple, tracts.collect())),
                sorted(map(tuple, wh.dim_borrower(df).collect())))

    assert ids(loans.coalesce(1)) == ids(loans.repartition(7))


def test_missing_income_tract_comes_first_in_income_by_tract(spark):
    _, _, _, _, t = build(spark, [
        dict(record_num_sf_ctf=1, tract_2020=1, income_annual=None),
        dict(record_num_sf_ctf=2, tract_2020=2, income_annual=50000.0),
        dict(record_num_sf_ctf=3, tract_2020=3, income_annual=90000.0)])
    order = [r["tract_2020"] for r in questions.income_by_tract(t).collect()]
    assert order == [1, 3, 2]


def test_county_terms_vs_delinquency_weights_pairs(spark):
    # Two counties share one name: LTV 60 with one month, LTV 90 with two months.
    lookup = county_lookup(spark, ((17, 31, "Same County"), (17, 43, "Same County")))
    _, counties, _, _, t = build(spark, [dict(record_num_sf_ctf=1, county_fips=31, ltv=60.0),
                                         dict(record_num_sf_ctf=2, county_fips=43, ltv=90.0)],
                                 lookup)
    ids = {r["county_fips"]: r["county_id"] for r in counties.collect()}
    fact = spark.createDataFrame(
        [(1, ids[31], "2024-01-01", 2.0), (2, ids[43], "2024-01-01", 3.0),
         (3, ids[43], "2024-02-01", None)],
        "delinquency_id long, county_id int, ym string, r double").select(
        "delinquency_id", "county_id", F.col("ym").cast("date").alias("year_month"),
        F.col("r").cast("decimal(6,3)").alias("delinquency_rate"),
        F.lit("90_plus").alias("delinquency_type"))
    t["fact_delinquency"] = fact
    row = questions.county_terms_vs_delinquency(t).first()
    assert row["avg_ltv"] == 80.0
    # Naive pairs: rates 2 (x1 loan) and 3 (x1 loan); null skipped.
    assert row["avg_90_plus_rate"] == 2.5


def test_unknown_county_and_missing_county_are_counted(spark):
    _, _, _, resolved, t = build(spark, [dict(record_num_sf_ctf=1, county_fips=999),
                                         dict(record_num_sf_ctf=2, county_fips=None),
                                         dict(record_num_sf_ctf=3)])
    counts = {r["id_name"]: r["unmatched"] for r in quality.unmatched_lookups(resolved).collect()}
    assert counts["county_id"] == 1 and counts["tract_id"] == 1 and counts["borrower_id"] == 0
    names = {r["county_fips"]: r["county_name"] for r in t["dim_county"].collect()}
    assert names == {31: "Alpha County", 999: None}
    assert t["fact_loans"].count() == 2


def test_rate_overflow_is_a_type_violation(spark):
    from tests.helpers import raw_loans
    raw = raw_loans(spark, [dict(record_num_sf_ctf=7, rate_orig=1000.5),
                            dict(record_num_sf_ctf=8, ltv=80.005)])
    out = quality.type_conformance_violations({"ent1_loans": raw}, county_lookup(spark),
                                              metro_lookup(spark)).collect()
    assert [(r["column_name"], r["record"], r["reason"]) for r in out] == [
        ("rate_orig", "7", "overflow")]


def test_tract_overflow_is_told_by_loans_with_the_kept_attributes(spark):
    from tests.helpers import raw_loans
    rows = [dict(record_num_sf_ctf=1, tract_minority_pct=None),
            dict(record_num_sf_ctf=2, tract_minority_pct=None),
            dict(record_num_sf_ctf=3, tract_minority_pct=1e9, tract_income_med=1.0),
            dict(record_num_sf_ctf=4, tract_2020=200, tract_minority_pct=1e9)]
    _, counties, _, _, t = build(spark, rows)
    t["fact_delinquency"] = spark.createDataFrame(
        [], "delinquency_id long, county_id int, year_month date, "
            "delinquency_rate decimal(6,3), delinquency_type string")
    cells = spark.createDataFrame([], "delinquency_id long, cell string")
    report = quality.validation_report(t, raw_loans(spark, rows), cells, counties)
    found = report.where("table_name = 'dim_tract' AND check = 'overflow'").collect()
    tract_id = t["dim_tract"].where("tract_2020 = 200").first()["tract_id"]
    assert [(r["column_name"], r["key_value"]) for r in found] == [
        ("tract_minority_pct", str(tract_id))]
