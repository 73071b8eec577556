"""Report datasets compared with direct pandas computations over the same marts."""

import numpy as np
import pandas as pd
import pytest

from tractlens import jobs
from tractlens.plans import reports


@pytest.fixture(scope="module")
def marts(spark, sf001):
    w = jobs.workload(spark, sf001)
    mart = w.loan_mart
    pdf = mart.toPandas()
    for c in ["rate_orig", "ltv", "income_annual", "tract_minority_pct"]:
        pdf[c] = pdf[c].astype(float)
    return w, mart, pdf


def _close(a, b, tol=1e-9):
    if a is None or (isinstance(a, float) and np.isnan(a)):
        return b is None or (isinstance(b, float) and np.isnan(b))
    return abs(a - b) <= tol * max(1.0, abs(b))


def test_enterprise_comparison(marts):
    _, mart, pdf = marts
    got = {(r["enterprise_name"], r["underserved"]): r
           for r in reports.enterprise_comparison(mart).collect()}
    sub = pdf.dropna(subset=["enterprise_name", "underserved"])
    for (e, u), g in sub.groupby(["enterprise_name", "underserved"]):
        r = got[(e, u)]
        assert _close(r["avg_rate"], g.rate_orig.mean())
        assert _close(r["avg_income"], g.income_annual.mean())
        assert _close(r["avg_dti"], g.dti_cat.mean())
        assert r["count"] == g.rate_orig.notna().sum()
    assert len(got) == sub.groupby(["enterprise_name", "underserved"]).ngroups


def test_rate_distribution(marts):
    _, mart, pdf = marts
    sub = pdf.dropna(subset=["rate_orig", "underserved"])
    lo, hi = sub.rate_orig.min(), sub.rate_orig.max()
    w = (hi - lo) / 50
    b = np.clip(np.floor((sub.rate_orig - lo) / w).astype(int) + 1, 1, 50)
    expected = sub.assign(bin=b).groupby(["underserved", "bin"]).size().to_dict()
    got = {(r["underserved"], r["bin"]): r["loans"]
           for r in reports.rate_distribution(mart).collect()}
    assert got == expected


def test_leverage_by_demographic(marts):
    w, _, _ = marts
    fact = w.fact_loans.join(w.dim_borrower, "borrower_id").select(
        "race1_borr", "ltv", "dti_cat").toPandas()
    fact["ltv"] = fact["ltv"].astype(float)
    got = {(r["attr_value"], r["metric"]): r
           for r in reports.leverage_by_demographic(w.fact_loans, w.dim_borrower).collect()}
    for key, g in fact.groupby(fact.race1_borr.fillna(-1)):
        for metric in ["ltv", "dti_cat"]:
            vals = g[metric].dropna().to_numpy(dtype=float)
            r = got[(None if key == -1 else int(key), metric)]
            assert r["loans"] == len(vals)
            assert _close(r["median"], float(np.percentile(vals, 50)))
            assert _close(r["p25"], float(np.percentile(vals, 25)))
            assert _close(r["mean"], vals.mean())


def test_rate_distribution_by_minority(marts):
    _, mart, pdf = marts
    sub = pdf.dropna(subset=["rate_orig", "tract_minority_pct"])
    edges = [0, 20, 40, 60, 80, 100]
    got = {r["band"]: r for r in reports.rate_distribution_by_minority(mart).collect()}
    for lo, hi in zip(edges[:-1], edges[1:]):
        last = hi == 100
        m = (sub.tract_minority_pct >= lo) & ((sub.tract_minority_pct <= hi) if last
                                              else (sub.tract_minority_pct < hi))
        vals = sub.loc[m, "rate_orig"].to_numpy()
        if len(vals) == 0:
            assert f"{lo}-{hi}" not in got
            continue
        r = got[f"{lo}-{hi}"]
        assert r["loans"] == len(vals)
        for p in [10, 25, 50, 75, 90]:
            assert _close(r[f"p{p}"], float(np.percentile(vals, p)))


def test_county_risk_profile_and_heatmap(marts):
    w, mart, pdf = marts
    dm = w.delinquency_mart.toPandas()
    got = {r["county_name"]: r for r in reports.county_risk_profile(mart, w.delinquency_mart)
           .collect()}
    loans = pdf.dropna(subset=["county_name"]).groupby("county_name")
    rates = dm[dm.delinquency_type == "90_plus"].groupby("county_name").delinquency_rate.mean()
    expected = 0
    for name, g in loans:
        row = dict(pct=g.area_concentrated_poverty.mean(), rate=g.rate_orig.mean(),
                   n=g.rate_orig.notna().sum(), d=rates.get(name))
        if any(v is None or pd.isna(v) for v in row.values()) or pd.isna(g.income_annual.mean()):
            assert name not in got
            continue
        expected += 1
        assert _close(got[name]["pct_underserved"], row["pct"])
        assert _close(got[name]["avg_90_delinq"], row["d"])
        assert got[name]["total_loans"] == row["n"]
    assert len(got) == expected
    names = reports.default_counties(w.county_lookup)
    heat = {(r["county_name"], r["year"]): r["mean_rate"]
            for r in reports.delinquency_heatmap(w.delinquency_mart, names).collect()}
    sub = dm[(dm.delinquency_type == "90_plus") & dm.county_name.isin(names)]
    exp = sub.groupby([sub.county_name, pd.to_datetime(sub.year_month).dt.year]) \
        .delinquency_rate.mean()
    assert set(heat) == set(exp.index)
    for k, v in exp.items():
        assert _close(heat[k], v)


def test_metro_cohort_gaps(spark, sf001):
    w = jobs.workload(spark, sf001)
    nat = w.national_doubles().toPandas()
    got = {r["cbsa_metro_code"]: r for r in jobs.metro_cohort_gaps(spark, sf001).collect()}
    sub = nat[nat.cbsa_metro_code.notna() & (nat.cbsa_metro_code != 99999)]
    assert len(got) == sub.cbsa_metro_code.nunique()
    for code, g in sub.groupby("cbsa_metro_code"):
        r = got[code]
        assert r["loans"] == len(g)
        a = g.loc[g.area_concentrated_poverty == 1, "rate_orig"].mean()
        b = g.loc[g.area_concentrated_poverty == 0, "rate_orig"].mean()
        if not (pd.isna(a) or pd.isna(b)):
            assert _close(r["rate_gap"], a - b)
        else:
            assert r["rate_gap"] is None


def test_delinquency_year_over_year(marts):
    w, _, _ = marts
    dm = w.delinquency_mart.toPandas()
    sub = dm[(dm.delinquency_type == "90_plus") & dm.county_name.notna()]
    means = sub.groupby([sub.county_name, pd.to_datetime(sub.year_month).dt.year]) \
        .delinquency_rate.mean()
    got = {(r["county_name"], r["year"]): r
           for r in reports.delinquency_year_over_year(w.delinquency_mart).collect()}
    assert set(got) == set(means.index)
    for (name, year), m in means.items():
        r = got[(name, year)]
        assert _close(r["mean_rate"], m)
        prev = means.get((name, year - 1))
        if prev is None or pd.isna(prev) or pd.isna(m):
            assert r["change"] is None
        else:
            assert _close(r["change"], m - prev)
