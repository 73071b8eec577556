"""The jobs that store many results at once, compared with each result on its own."""

from collections import Counter

import pytest

from tractlens import jobs
from tractlens.plans import analysis, reports
from tractlens.plans.questions import QUESTIONS
from tractlens.session import materialize, shared_folder
from tractlens.sources import store


@pytest.fixture(scope="module")
def built(spark, sf001):
    """One workload with its marts stored, and the warehouse tables it consists of."""
    w = jobs.workload(spark, sf001)
    tables = {n: materialize(df) for n, df in w.warehouse_tables().items()}
    return w, tables, materialize(w.loan_mart), materialize(w.delinquency_mart)


def rows(df):
    """Rows in any order, fractions to nine digits, as sums may run in another order."""
    return Counter(tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in r)
                   for r in df.collect())


def compare(spark, root, summary, wanted):
    stored = store.read_tables(spark, f"{shared_folder(spark)}/{root}", list(wanted))
    counts = dict(map(tuple, summary.collect()))
    assert counts.keys() >= wanted.keys()
    for name, df in wanted.items():
        expected = rows(df)
        assert rows(stored[name]) == expected, name
        assert counts[name] == expected.total() > 0, name


def test_stored_answers(spark, sf001, built):
    _, tables, _, _ = built
    compare(spark, "business_questions", jobs.business_questions_run(spark, sf001),
            {name: question(tables) for name, question in QUESTIONS.items()})


def test_stored_dashboard_tables(spark, sf001, built):
    w, _, loans, delinquency = built
    names = reports.default_counties(w.county_lookup)
    summary = jobs.dashboard_datasets_refresh(spark, sf001)
    assert summary.count() == 11
    compare(spark, "dashboard", summary, {
        "overview_kpis": reports.overview_kpis(loans),
        "loan_volume_by_county": reports.loan_volume_by_county(loans),
        "underserved_share": reports.underserved_share(loans),
        "cohort_means": reports.cohort_means(loans),
        "rate_distribution": reports.rate_distribution(loans),
        "cohort_significance": reports.cohort_significance(reports.cohort_ttests(loans)),
        "county_options": reports.county_options(delinquency),
        "delinquency_series": reports.delinquency_series(delinquency, names),
        "delinquency_heatmap": reports.delinquency_heatmap(delinquency, names),
        "enterprise_comparison": reports.enterprise_comparison(loans)})


def test_stored_analysis_shares_one_split(spark, sf001, built):
    _, _, loans, _ = built
    summary = jobs.regression_analysis_run(spark, sf001)
    assert summary.count() == 10
    model_rows = materialize(jobs.analysis_rows(loans))
    compare(spark, "analysis", summary, {
        "cohort_ttests": reports.cohort_ttests(loans),
        "rate_median": analysis.rate_median(model_rows),
        "high_rate_labels": analysis.high_rate_labels(model_rows),
        "holdout_split": analysis.holdout_split(model_rows)})
    stored = store.read_tables(spark, f"{shared_folder(spark)}/analysis",
                               ["holdout_split", "high_rate_holdout_accuracy"])
    assert (stored["high_rate_holdout_accuracy"].first()["n_test"]
            == stored["holdout_split"].where("is_test").count())
