"""Country-wide statistics checked against direct computations."""

import numpy as np

from tractlens import jobs


def test_state_cohort_ttests(spark, sf001):
    nat = jobs.workload(spark, sf001).national_doubles().toPandas()
    got = {(r["state_fips"], r["metric"]): r for r in jobs.state_cohort_ttests(spark, sf001).collect()}
    for s, g in nat.dropna(subset=["state_fips"]).groupby("state_fips"):
        for metric in ["rate_orig", "ltv", "income_annual"]:
            a = g.loc[g.area_concentrated_poverty == 1, metric].dropna().to_numpy()
            b = g.loc[g.area_concentrated_poverty == 0, metric].dropna().to_numpy()
            r = got[(int(s), metric)]
            assert (r["n1"], r["n0"], r["df"]) == (len(a), len(b), len(a) + len(b) - 2)
            if len(a) >= 2 and len(b) >= 2:
                sp2 = ((len(a) - 1) * a.var(ddof=1) + (len(b) - 1) * b.var(ddof=1)) / \
                      (len(a) + len(b) - 2)
                if sp2 > 0:
                    t = (a.mean() - b.mean()) / np.sqrt(sp2 * (1 / len(a) + 1 / len(b)))
                    assert abs(r["t_statistic"] - t) <= 1e-8 * max(1.0, abs(t))
                    assert 0.0 <= r["p_value"] <= 1.0
            else:
                assert r["t_statistic"] is None and r["p_value"] is None


def test_approx_percentiles_rank_bound(spark, sf01):
    mart = jobs.workload(spark, sf01).loan_mart.toPandas()
    got = jobs.approx_rate_percentiles_by_cohort(spark, sf01).collect()
    for r in got:
        vals = np.sort(mart.loc[mart.underserved == r["underserved"], "rate_orig"]
                       .dropna().astype(float).to_numpy())
        n = len(vals)
        lo = np.searchsorted(vals, r["rate"], "left")
        hi = np.searchsorted(vals, r["rate"], "right")
        assert r["n"] == n and hi > lo
        assert lo - 0.01 * n <= r["p"] * n <= hi + 0.01 * n
    for cohort in {r["underserved"] for r in got}:
        rates = [r["rate"] for r in sorted(got, key=lambda r: r["p"]) if r["underserved"] == cohort]
        assert rates == sorted(rates)
