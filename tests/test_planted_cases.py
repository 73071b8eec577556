"""Questions, reports and warehouse checks on small made-up rows with known answers."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tractlens import jobs
from tractlens.plans import quality, questions, reports

JAN, FEB = date(2024, 1, 1), date(2024, 2, 1)


@pytest.fixture(scope="module")
def small(spark):
    """Counties 1 and 2 share a name, county 3 has none."""
    rates = [(1, "90_plus", JAN, "1.00"), (2, "90_plus", JAN, "2.01"), (1, "90_plus", FEB, None),
             (3, "90_plus", JAN, "4.00"), (1, "30_89", JAN, "0.50"), (9, "90_plus", JAN, "9.00")]
    return {
        "dim_county": spark.createDataFrame([(1, "Alpha"), (2, "Alpha"), (3, None)],
                                            "county_id int, county_name string"),
        "fact_delinquency": spark.createDataFrame(
            [(c, t, m, r and Decimal(r)) for c, t, m, r in rates],
            "county_id int, delinquency_type string, year_month date, "
            "delinquency_rate decimal(10,2)"),
        "dim_tract": spark.createDataFrame(
            [(1, Decimal("20.00")), (2, Decimal("20.00")), (3, None), (4, Decimal("5.50"))],
            "tract_id int, tract_minority_pct decimal(6,2)"),
        "fact_loans": spark.createDataFrame(
            [(1, Decimal("6.000")), (2, Decimal("7.000")), (2, None), (3, Decimal("5.000")),
             (4, None), (8, Decimal("1.000"))], "tract_id int, rate_orig decimal(6,3)"),
    }


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_serious_delinquency_trend_pools_counties_of_one_name(small):
    assert rows(questions.serious_delinquency_trend(small)) == [
        ("Alpha", JAN, pytest.approx(1.505)), (None, JAN, 4.0), ("Alpha", FEB, None)]


def test_delinquency_by_county_type_rounds_half_up(small):
    assert rows(questions.delinquency_by_county_type(small)) == [
        ("Alpha", "30_89", 0.5), ("Alpha", "90_plus", 1.51), (None, "90_plus", 4.0)]


def test_rate_by_minority_pct_keeps_the_null_group(small):
    assert rows(questions.rate_by_minority_pct(small)) == [
        (Decimal("5.50"), None), (Decimal("20.00"), 6.5), (None, 5.0)]


def test_county_options_and_series(spark):
    mart = spark.createDataFrame(
        [("90_plus", "B", FEB, None), ("90_plus", "B", JAN, 1.0), ("90_plus", "A", JAN, 2.0),
         ("30_89", "B", JAN, 3.0), ("30_89", "C", JAN, 4.0), ("90_plus", None, JAN, 5.0)],
        "delinquency_type string, county_name string, year_month date, delinquency_rate double")
    assert rows(reports.county_options(mart)) == [("A",), ("B",)]
    assert rows(reports.delinquency_series(mart, ["B"])) == [
        ("30_89", "B", JAN, 3.0), ("90_plus", "B", JAN, 1.0), ("90_plus", "B", FEB, None)]
    assert rows(reports.delinquency_series(mart, [])) == []


def test_lending_activity_keeps_tracts_of_different_counties_apart(spark):
    mart = spark.createDataFrame(
        [(31, 100, "A", 1, 6.0), (31, 100, "A", 0, None), (43, 100, None, None, 7.0),
         (None, 100, "A", 1, 8.0)],
        "county_fips int, tract_2020 long, county_name string, area_concentrated_poverty int, "
        "rate_orig double")
    assert sorted(rows(reports.lending_activity_by_area(mart))) == [
        (31, 100, "A", 2, 1, 6.0), (43, 100, None, 1, 0, 7.0)]


def test_delinquency_by_underserved_bands_at_the_median(spark):
    profile = spark.createDataFrame([("A", 10.0, 1.0), ("B", 20.0, 2.0), ("C", 30.0, None)],
                                    "county_name string, pct_underserved double, "
                                    "avg_90_delinq double")
    bands = {r["county_name"]: r["band"]
             for r in reports.delinquency_by_underserved(profile).collect()}
    assert bands == {"A": "Low", "B": "Low", "C": "High"}


def test_null_profile_counts_every_column(spark):
    table = spark.createDataFrame([(1, None), (None, None), (3, "x")], "a int, b string")
    assert sorted(rows(quality.null_profile({"t": table}))) == [("t", "a", 1, 3), ("t", "b", 2, 3)]


def test_warehouse_checks_find_planted_faults(spark, sf001):
    tables = dict(jobs.workload(spark, sf001).warehouse_tables())
    loans, key = tables["fact_loans"], quality.PRIMARY_KEYS["fact_loans"]
    required = next(c for c in quality.REQUIRED_COLUMNS["fact_loans"] if c not in (key, "tract_id"))
    first = loans.agg(F.min(key)).first()[0]
    # A second row of one loan, with a tract that does not exist and a gap.
    planted = (loans.where(F.col(key) == first)
               .withColumn("tract_id", F.lit(-5).cast(loans.schema["tract_id"].dataType))
               .withColumn(required, F.lit(None).cast(loans.schema[required].dataType)))
    before = {f.__name__: set(rows(f(tables)))
              for f in (quality.foreign_key_violations, quality.not_null_violations)}
    tables["fact_loans"] = loans.unionByName(planted)
    assert (set(rows(quality.foreign_key_violations(tables))) - before["foreign_key_violations"]
            == {("fact_loans", "tract_id", -5, 1)})
    assert (set(rows(quality.not_null_violations(tables))) - before["not_null_violations"]
            == {("fact_loans", required, str(first), 1)})
    repeated = quality.repeated_keys([(tables["fact_loans"], "fact_loans", [key])])
    assert rows(repeated) == [("fact_loans", key, str(first), 2)]
