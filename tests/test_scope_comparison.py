"""Answers of two scopes in one table, and the reports that extend it."""

import pytest

from tractlens import jobs
from tractlens.plans import analysis, reports
from tractlens.workload import Scope


def test_swapped_scopes_swap_the_columns(spark, sf001):
    metro, rest = Scope(), Scope(other_metros=True)
    found = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.scope_comparison(spark, sf001).collect()}
    swapped = jobs.scope_comparison(spark, sf001, rest, metro).collect()
    assert {tuple(r)[:4]: (r["rest"], r["metro"]) for r in swapped} == found
    # The first scope's side is the warehouse's own answer.
    for r in jobs.ltv_by_poverty(spark, sf001).collect():
        flag = None if r["area_concentrated_poverty"] is None else str(r["area_concentrated_poverty"])
        for measure in ("total_loans", "avg_ltv"):
            assert found["ltv_by_poverty", flag, None, measure][0] == pytest.approx(r[measure])
    assert any(b is not None for _, b in found.values())


def test_card_and_bar_texts(spark):
    kpis = spark.createDataFrame([(1234567, 1001, 7, 1100)], "total_loans long, tract_codes long, "
                                 "counties long, underserved_tract_codes long")
    means = spark.createDataFrame([("Underserved", "income_annual", 105320.6),
                                   ("Underserved", "ltv", 80.1)],
                                  "underserved string, metric string, mean double")
    rows = {(r["label"], r["cohort"]): r["text"] for r in
            reports.dashboard_value_labels(kpis, means).collect()}
    assert len(rows) == 12
    assert [rows[label, None] for label in ("Total Loans", "Census Tracts", "Counties",
                                            "Underserved Tracts")] == ["1,234,567", "1,001", "7", "1100"]
    assert rows["Borrower Income ($)", "Underserved"] == "$105,321"
    assert rows["LTV Ratio (%)", "Underserved"] == "80.10"
    assert rows["LTV Ratio (%)", "Non-Underserved"] is None


def test_dti_code_as_number_and_as_missing(spark, sf001):
    mart = jobs.workload(spark, sf001).loan_mart
    effect = {(r["analysis"], r["statistic"]): r for r in analysis.dti_code_effect(mart).collect()}
    assert len(effect) == 15
    test = reports.cohort_ttests(mart).where("metric = 'dti_cat'").first()
    assert effect["dti_ttest", "mean1"]["as_coded"] == pytest.approx(test["mean1"], abs=1e-9)
    for r in jobs.rate_ols_coefficients(spark, sf001).collect():
        assert effect["rate_regression", r["term"]]["as_coded"] == pytest.approx(
            r["coefficient"], abs=1e-9)
    fewer = mart.where("dti_cat != 99 or dti_cat is null")
    assert {k: r["as_missing"] for k, r in effect.items()} == pytest.approx(
        {(r["analysis"], r["statistic"]): r["value"] for r in analysis.dti_statistics(fewer).collect()})
