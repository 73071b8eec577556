"""Two-sample pooled-variance t-tests as one conditional aggregate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlens.functions.stats import student_t_two_sided_p


def pooled_ttests(df: DataFrame, flag: str, metrics: Sequence[str],
                  groups: Sequence[str] = ()) -> DataFrame:
    """Compare rows with ``flag`` = 1 against ``flag`` = 0 on each metric.

    One pass over the rows computes, per group, both cohorts' counts, means
    and sample variances for every metric (Spark's variance aggregates merge
    numerically stable partial moments). Nulls are dropped per metric; rows
    whose flag is neither 0 nor 1 are ignored. difference = mean1 - mean0,
    df = n0 + n1 - 2, sp2 = ((n1-1) v1 + (n0-1) v0) / df, and
    t = difference / sqrt(sp2 (1/n1 + 1/n0)) with a two-sided p-value. t and p
    are null when a cohort has fewer than two values or sp2 is 0.
    """
    g = list(groups)
    aggs = []
    for i, m in enumerate(metrics):
        v = F.col(m).cast("double")
        for c in (0, 1):
            x = F.when(F.col(flag) == c, v)
            aggs += [F.count(x).alias(f"n{c}_{i}"), F.avg(x).alias(f"m{c}_{i}"),
                     F.var_samp(x).alias(f"v{c}_{i}")]
    wide = df.groupBy(*g).agg(*aggs) if g else df.agg(*aggs)
    stack = ", ".join(
        f"'{m}', n0_{i}, n1_{i}, m0_{i}, m1_{i}, v0_{i}, v1_{i}" for i, m in enumerate(metrics))
    long = wide.selectExpr(
        *g, f"stack({len(metrics)}, {stack}) as (metric, n0, n1, mean0, mean1, v0, v1)")
    sp2 = "(((n1 - 1) * v1 + (n0 - 1) * v0) / (n0 + n1 - 2))"
    ok = f"(n0 >= 2 AND n1 >= 2 AND {sp2} > 0)"
    t = f"CASE WHEN {ok} THEN (mean1 - mean0) / sqrt({sp2} * (1.0D / n1 + 1.0D / n0)) END"
    return (long
            .withColumn("difference", F.col("mean1") - F.col("mean0"))
            .withColumn("t_statistic", F.expr(t))
            .withColumn("df", (F.col("n0") + F.col("n1") - 2).cast("bigint"))
            .withColumn("p_value", student_t_two_sided_p("t_statistic", "cast(df as double)"))
            .select(*g, "metric", F.col("n0").cast("bigint").alias("n0"),
                    F.col("n1").cast("bigint").alias("n1"), "mean0", "mean1", "difference",
                    "t_statistic", "df", "p_value"))
