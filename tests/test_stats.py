import numpy as np
from pyspark.sql import functions as F
from tractlens.operators.ols import ols_fit
from tractlens.operators.ttest import pooled_ttests
from tractlens.plans import analysis
from tractlens.plans.marts import FEATURES, TERM_NAMES


def test_pooled_ttest_hand_case(spark):
    df = spark.createDataFrame([(1, 4.0), (1, 5.0), (1, 6.0), (0, 1.0), (0, 2.0), (0, 3.0),
                                (None, 9.0), (1, None)], "f int, v double")
    r = pooled_ttests(df, "f", ["v"]).first()
    assert (r["n0"], r["n1"], r["df"]) == (3, 3, 4)
    assert r["difference"] == 3.0
    assert abs(r["t_statistic"] - 3.674234614) < 1e-8


def test_ttest_degenerate_cohorts_give_nulls(spark):
    df = spark.createDataFrame([(1, 4.0), (0, 1.0), (0, 1.0)], "f int, v double")
    r = pooled_ttests(df, "f", ["v"]).first()
    assert r["t_statistic"] is None and r["p_value"] is None


def test_ols_small_case_and_both_adjusted_r2(spark):
    df = spark.createDataFrame([(float(x), float(y)) for x, y in
                                zip([1, 2, 3, 4, 5], [2, 4, 5, 4, 5])], "x double, y double")
    fit = ols_fit(df, "y", ["x"], ["Intercept", "x"]).orderBy("position").collect()
    assert abs(fit[0]["coefficient"] - 2.2) < 1e-12 and abs(fit[1]["coefficient"] - 0.6) < 1e-12
    m = fit[0]
    assert abs(m["r2"] - 0.6) < 1e-12
    assert abs(m["adj_r2"] - (1 - 0.4 * 4 / 3)) < 1e-12
    assert abs(m["adj_r2_reference"] - 0.2) < 1e-12


def test_ols_matches_numpy_on_loan_rows(spark, sf001):
    from tractlens import jobs
    rows = jobs.workload(spark, sf001).model_rows()
    pdf = rows.toPandas()
    X = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy() for c in FEATURES])
    y = pdf["y"].to_numpy()
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    n, k = X.shape
    mse = resid @ resid / (n - k)
    se = np.sqrt(np.diag(mse * np.linalg.inv(X.T @ X)))
    fit = analysis.rate_ols(rows).orderBy("position").collect()
    assert [r["term"] for r in fit] == TERM_NAMES
    for r in fit:
        i = r["position"]
        assert abs(r["coefficient"] - beta[i]) <= 1e-7 * max(1.0, abs(beta[i]))
        assert abs(r["std_error"] - se[i]) <= 1e-7 * se[i]
    assert abs(fit[0]["sse"] - resid @ resid) < 1e-6 * (resid @ resid)


def test_ols_rejects_rank_deficient_design(spark):
    df = spark.createDataFrame([(float(i), float(i % 3), 1.0) for i in range(20)],
                               "y double, a double, c double")
    fit = ols_fit(df, "y", ["a", "c"], ["Intercept", "a", "c"]).collect()
    assert len(fit) == 1 and "rank-deficient" in fit[0]["reason"]
    few = ols_fit(df.limit(2), "y", ["a"], ["Intercept", "a"]).collect()
    assert len(few) == 1 and few[0]["reason"] is not None


def test_median_label_is_strictly_above(spark):
    df = spark.createDataFrame([(1, i, float(v)) for i, v in enumerate([1, 2, 2, 3])],
                               "enterprise int, record_num_sf_ctf long, y double")
    labels = [r["high_rate"] for r in analysis.high_rate_labels(df).orderBy("record_num_sf_ctf")
              .collect()]
    assert labels == [0, 0, 0, 1]


def test_pearson_test_and_constant_column(spark):
    xs, ys = [1, 2, 3, 4, 5], [2, 4, 5, 4, 5]
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip(xs, ys)], "x double, y double")
    r = analysis.pearson_test(df, "x", "y").first()
    assert abs(r["r"] - 0.7745966692) < 1e-9 and r["n_counties"] == 5
    flat = spark.createDataFrame([(float(x), 1.0) for x in xs], "x double, y double")
    r = analysis.pearson_test(flat, "x", "y").first()
    assert r["r"] is None and r["p_value"] is None


def _newton_logistic(X, y, iters=50):
    beta = np.zeros(X.shape[1])
    pen = np.eye(X.shape[1])
    pen[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ beta))
        g = X.T @ (p - y) + pen @ beta
        H = (X * (p * (1 - p))[:, None]).T @ X + pen
        beta = beta - np.linalg.solve(H, g)
    return beta


def test_logistic_matches_newton_solution(spark, sf001):
    from tractlens import jobs
    rows = jobs.workload(spark, sf001).model_rows()
    model = analysis.HighRateModel(rows)
    train = model.rows.where(~F.col("is_test")).toPandas()
    X = np.column_stack([np.ones(len(train))] + [train[c].to_numpy() for c in FEATURES])
    beta = _newton_logistic(X, train["high_rate"].to_numpy().astype(float))
    got = np.array([model.intercept, *model.coefficients])
    assert np.max(np.abs(got - beta) / np.maximum(1e-12, np.abs(beta))) < 1e-9
    assert model.n_train == len(train)


def test_holdout_split_is_stable_and_near_one_fifth(spark, sf01):
    from tractlens import jobs
    rows = jobs.workload(spark, sf01).model_rows()
    a = analysis.holdout_split(rows)
    b = analysis.holdout_split(rows.repartition(5))
    assert a.exceptAll(b).count() == 0
    n = a.count()
    k = a.where("is_test").count()
    assert abs(k - 0.2 * n) <= 4 * (0.16 * n) ** 0.5 + 1
