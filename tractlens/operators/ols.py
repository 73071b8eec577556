"""Ordinary least squares from distributed, numerically stable moments.

One aggregate pass computes, per group, the row count, the means and every
pairwise sample covariance of the label and the features. Spark's covariance
aggregates update and merge centred co-moments, so no raw sums of squares
(and none of their cancellation) are involved. The centred normal equations
of each group, a k-by-k system, are then solved in a grouped pandas function
that sees one row per group. Only moments and coefficients leave the scan.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tractlens.functions.stats import student_t_two_sided_p

# The grouped solve runs in Python workers; shipping this module's functions
# by value lets it run where the library is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Nullable pandas types, so missing values reach Spark as nulls.
_PANDAS_TYPES = {T.IntegerType: "Int32", T.LongType: "Int64", T.DoubleType: "Float64",
                 T.StringType: "object"}

# Smallest eigenvalue of the features' correlation matrix below which the
# design is treated as rank-deficient.
_RANK_TOL = 1e-10


def ols_moments(df: DataFrame, label: str, features: Sequence[str],
                groups: Sequence[str] = ()) -> DataFrame:
    """Count, means and pairwise covariances of label and features per group."""
    cols = [label, *features]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(c).alias(f"mean_{i}") for i, c in enumerate(cols)]
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            aggs.append(F.covar_samp(cols[i], cols[j]).alias(f"cov_{i}_{j}"))
    g = list(groups)
    return df.groupBy(*g).agg(*aggs) if g else df.agg(*aggs)


def _solve_group(row: pd.Series, k_feat: int, terms: Sequence[str]) -> list[dict]:
    n = int(row["n"])
    k = k_feat + 1
    base = {"n": n, "k": k}
    if n <= k:
        return [{**base, "reason": f"{n} complete rows; more than {k} needed"}]
    p = k_feat + 1
    cov = np.empty((p, p))
    for i in range(p):
        for j in range(i, p):
            v = row[f"cov_{i}_{j}"]
            cov[i, j] = cov[j, i] = np.nan if v is None else float(v)
    if not np.all(np.isfinite(cov)):
        return [{**base, "reason": "moments are not finite"}]
    means = np.array([float(row[f"mean_{i}"]) for i in range(p)])
    s = cov * (n - 1)
    sxx, sxy, syy = s[1:, 1:], s[1:, 0], s[0, 0]
    scale = np.sqrt(np.diag(sxx))
    flat = scale <= 1e-12 * np.maximum(1.0, np.abs(means[1:])) * np.sqrt(n)
    if np.any(flat):
        names = ", ".join(t for t, f in zip(terms[1:], flat) if f)
        return [{**base, "reason": f"rank-deficient design: constant term {names}"}]
    corr = sxx / np.outer(scale, scale)
    if np.linalg.eigvalsh(corr).min() < _RANK_TOL:
        return [{**base, "reason": "rank-deficient design: collinear terms"}]
    # Solve on the correlation scale for conditioning, then undo the scaling.
    inv_corr = np.linalg.inv(corr)
    sxx_inv = inv_corr / np.outer(scale, scale)
    slopes = sxx_inv @ sxy
    intercept = means[0] - slopes @ means[1:]
    sse = max(float(syy - slopes @ sxy), 0.0)
    sst = float(syy)
    mse = sse / (n - k)
    var_slopes = mse * np.diag(sxx_inv)
    var_int = mse * (1.0 / n + means[1:] @ sxx_inv @ means[1:])
    coef = np.concatenate([[intercept], slopes])
    se = np.sqrt(np.concatenate([[var_int], var_slopes]))
    r2 = 1.0 - sse / sst if sst > 0 else None
    metrics = {
        **base, "sse": sse, "sst": sst, "mse": mse, "r2": r2,
        "adj_r2": None if r2 is None else 1.0 - (1.0 - r2) * (n - 1) / (n - k),
        "adj_r2_reference": (None if r2 is None or n - k - 1 <= 0
                             else 1.0 - (1.0 - r2) * (n - 1) / (n - k - 1)),
    }
    return [{**metrics, "position": i, "term": terms[i], "coefficient": float(coef[i]),
             "std_error": float(se[i])} for i in range(k)]


def ols_fit(df: DataFrame, label: str, features: Sequence[str], terms: Sequence[str],
            groups: Sequence[Column | str] = ()) -> DataFrame:
    """Least-squares fit of ``label`` on an intercept and ``features`` per group.

    ``terms`` names the intercept and each feature, in order. Returns one row
    per (group, term) for fitted groups, with coefficient, classical standard
    error, t statistic, two-sided p-value (n - k degrees of freedom) and the
    group's fit metrics (n, k, sse, sst, mse, r2, adj_r2, adj_r2_reference).
    A group with n <= k rows or a rank-deficient design gets a single row
    whose ``reason`` says why and whose term columns are null.
    """
    g = list(groups)
    moments = ols_moments(df, label, features, g)
    k_feat = len(features)
    gfields = [f for f in moments.schema.fields if f.name in g]
    schema = T.StructType(gfields + [
        T.StructField("position", T.IntegerType()), T.StructField("term", T.StringType()),
        T.StructField("n", T.LongType()), T.StructField("k", T.IntegerType()),
        T.StructField("coefficient", T.DoubleType()), T.StructField("std_error", T.DoubleType()),
        T.StructField("sse", T.DoubleType()), T.StructField("sst", T.DoubleType()),
        T.StructField("mse", T.DoubleType()), T.StructField("r2", T.DoubleType()),
        T.StructField("adj_r2", T.DoubleType()), T.StructField("adj_r2_reference", T.DoubleType()),
        T.StructField("reason", T.StringType()),
    ])
    names = [f.name for f in schema.fields]
    terms = list(terms)

    dtypes = {f.name: _PANDAS_TYPES.get(type(f.dataType), "object") for f in schema.fields}

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for _, row in pdf.iterrows():
            for out in _solve_group(row, k_feat, terms):
                rows.append({**{c: row[c] for c in g}, **out})
        frame = pd.DataFrame(rows, columns=names)
        return frame.astype({c: dtypes[c] for c in names})

    if not g:
        moments = moments.withColumn("_all", F.lit(0))
    fitted = moments.groupBy(*(g or ["_all"])).applyInPandas(solve, schema)
    t = "coefficient / std_error"
    return (fitted
            .withColumn("t_statistic", F.when(F.col("std_error") > 0, F.expr(t)))
            .withColumn("p_value", student_t_two_sided_p("t_statistic", "cast(n - k as double)")))
