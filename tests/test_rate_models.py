"""Residuals, hold-out accuracy and feature ranking against direct computation."""

import numpy as np
import pytest

from tractlens.plans import analysis
from tractlens.plans.marts import FEATURES, TERM_NAMES


@pytest.fixture(scope="module")
def model_rows(spark):
    """Random features, and a rate that follows them with noise."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(600, len(FEATURES)))
    y = 6 + x @ np.linspace(-0.5, 1, len(FEATURES)) + rng.normal(size=len(x))
    rows = [(1 + i % 2, i, float(y[i]), *map(float, x[i])) for i in range(len(x))]
    return spark.createDataFrame(rows, "enterprise int, record_num_sf_ctf long, y double, "
                                 + ", ".join(f"{f} double" for f in FEATURES))


def design(rows):
    return np.column_stack([np.ones(len(rows)), rows[FEATURES]])


def test_residuals_equal_least_squares(model_rows):
    rows = model_rows.toPandas().sort_values("record_num_sf_ctf")
    solved = np.linalg.lstsq(design(rows), rows["y"], rcond=None)[0]
    coefficients = analysis.collect_coefficients(analysis.rate_ols(model_rows))
    found = (analysis.rate_ols_residuals(model_rows, coefficients).toPandas()
             .sort_values("record_num_sf_ctf"))
    np.testing.assert_allclose(found["residual"], rows["y"] - design(rows) @ solved, atol=1e-9)


def test_accuracy_and_ranking_follow_from_the_fitted_terms(model_rows):
    model = analysis.HighRateModel(model_rows)
    terms = model.fit_table().toPandas().sort_values("position")["coefficient"].to_numpy()
    rows = model_rows.join(analysis.holdout_split(model_rows).where("is_test"),
                           ["enterprise", "record_num_sf_ctf"]).toPandas()
    high = rows["y"] > np.median(model_rows.toPandas()["y"])
    accuracy = model.holdout_accuracy().first()
    assert accuracy["n_test"] == len(rows)
    assert accuracy["accuracy"] == pytest.approx(((design(rows) @ terms > 0) == high).mean())
    ranking = model.feature_ranking().toPandas().sort_values("rank")
    order = 1 + np.argsort(-np.abs(terms[1:]), kind="stable")
    assert ranking["term"].tolist() == [TERM_NAMES[i] for i in order]
