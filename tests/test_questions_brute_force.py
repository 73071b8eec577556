"""Business questions and approximate summaries checked against direct computations."""

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest

from tractlens import jobs
from tractlens.plans import questions


@pytest.fixture(scope="module")
def wh(spark, sf01):
    w = jobs.workload(spark, sf01)
    t = w.warehouse_tables()
    loans = (t["fact_loans"].join(t["dim_tract"], "tract_id")
             .join(t["dim_county"].select("county_id", "county_name"), "county_id").toPandas())
    return t, loans


def _round(values, digits):
    vals = [Decimal(v) for v in values if v is not None and not pd.isna(v)]
    if not vals:
        return None
    mean = sum(vals) / Decimal(len(vals))
    return float(mean.quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))


def _key(v):
    return None if v is None or pd.isna(v) else int(v)


def test_rounded_poverty_questions(wh):
    t, loans = wh
    groups = loans.groupby(loans.area_concentrated_poverty.fillna(-1).astype(int))
    ltv = {r["area_concentrated_poverty"]: r for r in questions.ltv_by_poverty(t).collect()}
    rate = {r["area_concentrated_poverty"]: r["avg_interest_rate"]
            for r in questions.rate_by_poverty(t).collect()}
    dti = {r["area_concentrated_poverty"]: r["avg_dti_category"]
           for r in questions.dti_by_poverty(t).collect()}
    assert set(ltv) == {None if k == -1 else int(k) for k in groups.groups}
    for k, g in groups:
        k = None if k == -1 else int(k)
        assert ltv[k]["total_loans"] == len(g)
        assert ltv[k]["avg_ltv"] == _round(g.ltv, 2)
        assert rate[k] == _round(g.rate_orig, 3)
        assert dti[k] == _round(g.dti_cat.astype(object).map(lambda v: None if pd.isna(v) else int(v)), 2)


def test_income_by_tract_and_order(wh):
    t, loans = wh
    rows = questions.income_by_tract(t).collect()
    got = {r["tract_2020"]: r for r in rows}
    for code, g in loans.groupby("tract_2020"):
        assert got[code]["total_loans"] == len(g)
        assert got[code]["avg_income"] == _round(g.income_annual, 2)
    keys = [(r["avg_income"] is not None, -(r["avg_income"] or 0), r["tract_2020"]) for r in rows]
    assert keys == sorted(keys)


def test_enterprise_poverty_terms(wh):
    t, loans = wh
    got = {(r["enterprise_id"], r["area_concentrated_poverty"]): r
           for r in questions.terms_by_enterprise_poverty(t).collect()}
    flag = loans.area_concentrated_poverty.fillna(-1).astype(int)
    for (e, k), g in loans.groupby([loans.enterprise_id, flag]):
        r = got[(int(e), None if k == -1 else int(k))]
        assert r["avg_rate"] == _round(g.rate_orig, 3) and r["avg_ltv"] == _round(g.ltv, 2)


def test_county_loan_summary_means(wh):
    t, loans = wh
    got = {r["county_name"]: r for r in questions.county_loan_summary(t).collect()}
    for name, g in loans.groupby("county_name"):
        r = got[name]
        assert r["total_loans"] == len(g)
        assert abs(r["avg_ltv"] - g.ltv.astype(float).mean()) < 1e-9
        assert abs(r["avg_income"] - g.income_annual.dropna().astype(float).mean()) < 1e-6


def test_serious_delinquency_ranking(spark, wh):
    t, _ = wh
    d = (t["fact_delinquency"].join(t["dim_county"], "county_id")
         .where("delinquency_type = '90_plus'").toPandas())
    got = {r["county_name"]: r["avg_90_plus_rate"]
           for r in questions.serious_delinquency_ranking(t).collect()}
    for name, g in d.groupby("county_name"):
        assert got[name] == _round(g.delinquency_rate, 2)


def test_approximate_summaries_within_bounds(spark, sf01):
    w = jobs.workload(spark, sf01)
    loaded = w.loaded.toPandas()
    got = {(r["state_fips"], r["county_fips"]): r
           for r in jobs.approx_distinct_tracts_by_county(spark, sf01).collect()}
    sub = loaded.dropna(subset=["state_fips", "county_fips"])
    for (s, c), g in sub.groupby(["state_fips", "county_fips"]):
        r = got[(int(s), int(c))]
        exact = g.tract_2020.nunique()
        assert r["loans"] == len(g)
        assert abs(r["distinct_tracts"] - exact) <= 0.05 * exact and r["distinct_tracts"] <= len(g)
    nat = w.national_doubles().toPandas()
    med = {r["state_fips"]: r for r in jobs.approx_rate_median_by_state(spark, sf01).collect()}
    for s, g in nat.dropna(subset=["state_fips", "rate_orig"]).groupby("state_fips"):
        vals = np.sort(g.rate_orig.to_numpy())
        n = len(vals)
        r = med[int(s)]
        lo = np.searchsorted(vals, r["median_rate"], "left")
        hi = np.searchsorted(vals, r["median_rate"], "right")
        assert r["n"] == n and hi > lo
        assert lo - 0.001 * n <= n / 2 <= hi + 0.001 * n
