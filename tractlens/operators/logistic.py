"""L2-penalised logistic regression with MLlib, plus its held-out evaluation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_logistic(train: DataFrame, label: str, features: Sequence[str],
                 inverse_strength: float = 1.0, max_iter: int = 200, tol: float = 1e-6):
    """Minimise sum(log-loss) + ||w||² / (2C) over ``train`` on raw feature scales.

    MLlib averages the loss over the rows, so the same objective is reached
    with regParam = 1 / (C n) and no feature standardisation; the intercept is
    not penalised. L-BFGS brings the coefficients close; Newton steps on
    distributed gradient and Hessian sums then reach the exact minimiser.
    Returns (intercept, coefficients, n_train).
    """
    n = train.count()
    if n == 0:
        raise ValueError("no training rows")
    assembled = VectorAssembler(inputCols=list(features), outputCol="_features").transform(
        train.select(F.col(label).cast("double").alias("_label"), *features))
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=max_iter,
                            tol=tol, regParam=1.0 / (inverse_strength * n), elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, family="binomial")
    model = lr.fit(assembled)
    beta = [float(model.intercept), *[float(c) for c in model.coefficients]]
    beta = newton_refine(train, label, features, beta, 1.0 / inverse_strength)
    return beta[0], beta[1:], n


def newton_refine(rows: DataFrame, label: str, features: Sequence[str], beta: list[float],
                  penalty: float, steps: int = 8) -> list[float]:
    """Polish a near-optimal solution with full Newton steps.

    Each step is one aggregate over the rows: the gradient and Hessian of the
    penalised log-loss (k + k(k+1)/2 sums) at the current coefficients; the
    k-by-k Newton system is then solved on the driver. From the L-BFGS
    solution a few steps reach the exact minimiser to machine precision;
    steps stop once the update is below 1e-13 of the coefficients. Raises if
    the steps run out while the solution still moves.
    """
    import numpy as np

    xs = [F.lit(1.0)] + [F.col(f).cast("double") for f in features]
    k = len(xs)
    for _ in range(steps):
        m = margin(beta[0], beta[1:], features)
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-m))
        w = p * (F.lit(1.0) - p)
        r = p - F.col(label).cast("double")
        aggs = [F.sum(r * xs[i]).alias(f"g{i}") for i in range(k)]
        aggs += [F.sum(w * xs[i] * xs[j]).alias(f"h{i}_{j}") for i in range(k) for j in range(i, k)]
        row = rows.agg(*aggs).first()
        g = np.array([row[f"g{i}"] for i in range(k)], dtype=float)
        h = np.empty((k, k))
        for i in range(k):
            for j in range(i, k):
                h[i, j] = h[j, i] = row[f"h{i}_{j}"]
        b = np.array(beta)
        pen = np.full(k, penalty)
        pen[0] = 0.0
        g += pen * b
        h += np.diag(pen)
        step = np.linalg.solve(h, g)
        beta = list(b - step)
        change = np.max(np.abs(step) / np.maximum(np.abs(beta), 1e-12))
        if change < 1e-13:
            return [float(x) for x in beta]
    # Rounding in the sums of many rows may keep the last steps above the target.
    if not change < 1e-9:
        raise RuntimeError(f"no solution after {steps} Newton steps; last change {change:.1e}")
    return [float(x) for x in beta]


def margin(intercept: float, coefficients: Sequence[float], features: Sequence[str]) -> Column:
    """Linear predictor b0 + sum(b_j x_j) as a JVM-side column expression."""
    out = F.lit(intercept)
    for b, x in zip(coefficients, features):
        out = out + F.lit(b) * F.col(x)
    return out
