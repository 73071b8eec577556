"""Questions over loans and their origination records, on planted rows and against pandas."""

import datetime
from collections import defaultdict
from decimal import Decimal

import pytest

from tests.helpers import county_lookup, typed_loans
from tractlens import jobs
from tractlens.plans import national, originations
from tractlens.sources.delinquency import region_rates
from tractlens.sources.loans import dated_loans, one_per_record, with_origination
from tractlens.sources.loans import originations as read_records

JAN, FEB, MAR = (datetime.date(2024, m, 1) for m in (1, 2, 3))
RECORDS = "enterprise int, record_num_sf_ctf long, county_geoid int, origination_month date"


def series(spark, rows):
    """Made-up wide rows: (region type, code, cells of January to March 2024)."""
    return spark.createDataFrame([(t, code, *cells) for t, code, *cells in rows],
                                 "region_type string, fips_code string, m2024_01 string, "
                                 "m2024_02 string, m2024_03 string")


def dated(spark, loans, records):
    return with_origination(one_per_record(typed_loans(spark, loans)),
                            read_records(spark.createDataFrame(records, RECORDS)))


def test_rates_meet_earlier_delinquency(spark):
    loans = dated(spark, [
        dict(record_num_sf_ctf=1, rate_orig=6.0), dict(record_num_sf_ctf=1, rate_orig=6.0),
        dict(record_num_sf_ctf=2, rate_orig=7.0), dict(record_num_sf_ctf=3, county_fips=43),
        dict(record_num_sf_ctf=4), dict(record_num_sf_ctf=5), dict(record_num_sf_ctf=6, state_fips=None),
    ], [(1, 1, 17031, datetime.date(2024, 3, 9)), (1, 2, None, MAR), (1, 2, None, MAR),
        (1, 3, 17043, FEB), (1, 4, 17031, None), (1, 6, 17031, MAR)])
    wide = series(spark, [("County", "'17031'", " 2.5 ", "NA", "3"), ("State", "'17043'", "9", "9", "9")])
    rows = originations.monthly_rate_vs_delinquency(loans, wide, wide.limit(0), 2).collect()
    got = {(r["county_code"], r["month"], r["lag"]): tuple(r)[3:] for r in rows}
    assert got == {
        (17031, MAR, 0): (2, 6.5, Decimal("3.000"), None),
        (17031, MAR, 1): (2, 6.5, None, None),  # the cell of February holds no number
        (17031, MAR, 2): (2, 6.5, Decimal("2.500"), None),
        **{(17043, FEB, lag): (1, 6.5, None, None) for lag in range(3)}}


def test_series_meet_the_loans_as_one_row_per_county(spark):
    loans = dated(spark, [dict(record_num_sf_ctf=1)], [(1, 1, 17031, MAR)])
    # A made-up code too long for a county is no county of the loans.
    wide = series(spark, [("County", "17031", "1", "2", "3"), ("County", "99999999999", "4", "5", "6")])
    found = originations.monthly_rate_vs_delinquency(loans, wide, wide, 1)
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(r["lag"], int(r["rate_30_89"]), int(r["rate_90_plus"])) for r in found.collect()} == {
        (0, 3, 3), (1, 2, 2)}


def test_loans_and_records_are_merged_like_a_join(spark):
    loans = typed_loans(spark, [dict(record_num_sf_ctf=n, rate_orig=r) for n, r in
                                ((1, 5.0), (1, 5.0), (2, 6.0), (3, None), (None, 7.0))])
    records = spark.createDataFrame([(1, 1, 17031, MAR), (1, 1, 17031, MAR), (1, 3, None, FEB),
                                     (1, 4, 17031, FEB), (1, None, 17031, JAN)], RECORDS)
    merged = dated_loans(loans, records)
    joined = with_origination(one_per_record(loans), read_records(records))
    assert merged.schema.simpleString() == joined.schema.simpleString()
    assert sorted(map(str, merged.collect())) == sorted(map(str, joined.collect()))
    assert "Join" not in merged._jdf.queryExecution().executedPlan().toString()


def test_matched_gap_equals_a_pairwise_version(spark, sf001):
    loans = jobs.dated_loans(jobs.workload(spark, sf001))
    rows = loans.select("state_fips", "area_concentrated_poverty", "rate_orig", "enterprise", "month",
                        "purpose_ctf", "term_orig", "dti_cat", "ltv", "income_annual").collect()
    rows = [r for r in rows if None not in tuple(r)]

    def kind(r):
        return (*r[3:8], r["ltv"] // 5, r["income_annual"] // 25000)

    others = [(kind(r), float(r["rate_orig"])) for r in rows if r["area_concentrated_poverty"] == 0]
    want = defaultdict(lambda: [0, []])
    for r in (r for r in rows if r["area_concentrated_poverty"] == 1):
        own = kind(r)
        like = [rate for other, rate in others if other == own]
        want[r["state_fips"]][0] += 1
        if like:
            want[r["state_fips"]][1].append(float(r["rate_orig"]) - sum(like) / len(like))
    got = originations.matched_rate_gap(loans)
    found = {r["state_fips"]: r for r in got.collect()}
    assert found.keys() == want.keys() and any(gaps for _, gaps in want.values())
    for state, (n, gaps) in want.items():
        r = found[state]
        assert (r["underserved_loans"], r["matched_loans"]) == (n, len(gaps))
        assert r["rate_gap"] == (pytest.approx(sum(gaps) / len(gaps), abs=1e-9) if gaps else None)


def test_the_record_alone_names_the_county(spark):
    loans = dated(spark, [
        dict(record_num_sf_ctf=1, state_fips=None, county_fips=43),
        dict(record_num_sf_ctf=2, state_fips=None, county_fips=None),
        dict(record_num_sf_ctf=3, state_fips=None), dict(record_num_sf_ctf=4),
        dict(record_num_sf_ctf=5, state_fips=None),
    ], [(1, 1, 17031, JAN), (1, 2, 17043, None), (1, 4, 17031, JAN), (1, 5, 17999, JAN),
        (2, 3, 17031, JAN)])
    rows = originations.loans_named_by_record(loans, county_lookup(spark)).collect()
    assert sorted(tuple(r)[1:] for r in rows) == [
        (1, 43, 17031, "Alpha County"), (2, None, 17043, "Beta County"), (3, 31, None, None),
        (5, 31, 17999, None)]


def test_counties_beside_their_state_and_the_nation(spark):
    wide = series(spark, [
        ("County", "'17031'", "2.5", "NA", "3"), ("County", "'1009'", "1", "2.1d", None),
        ("County", "'abc'", "1", "1", "1"), ("State", "'17'", "2", "2", None),
        ("MetroArea", "'17'", "8", "8", "8"), ("National", "-----", "1.5", "1.5", "1.5")])
    rows = national.county_delinquency_vs_state({"90_plus": wide}).collect()
    d = Decimal
    assert sorted(tuple(r)[1:] for r in rows) == [
        (1009, JAN, d("1.000"), None, d("1.500"), None, d("-0.500")),
        (17031, JAN, d("2.500"), d("2.000"), d("1.500"), d("0.500"), d("1.000")),
        (17031, MAR, d("3.000"), None, d("1.500"), None, d("1.500"))]
    assert region_rates(wide, "State").count() == 2


def test_unexplained_rates_of_all_tracts_balance(spark, sf001):
    loans = jobs.workload(spark, sf001).national
    rows = national.tract_unexplained_rate(national.finance_rows(loans)).collect()
    assert abs(sum(r["loans"] * r["avg_residual"] for r in rows)) < 1e-6
    assert all((r["std_error"] is None) == (r["loans"] == 1) for r in rows)
    # The fit knows the purchaser, so the loans of one alone have no unique solution.
    alone = loans.where("enterprise = 1")
    assert national.tract_unexplained_rate(national.finance_rows(alone)).count() == 0
