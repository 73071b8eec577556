"""The statistical analysis of note rates over the loan mart's model rows.

Model rows are the complete cases of the rate regression (see
``marts.model_rows``): columns enterprise, record_num_sf_ctf, y (note rate)
and the seven features x1..x7.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlens.functions.stats import student_t_two_sided_p
from tractlens.operators.aggregates import exact_percentiles
from tractlens.operators.logistic import fit_logistic, margin
from tractlens.operators.ols import ols_fit
from tractlens.operators.ttest import pooled_ttests
from tractlens.plans import marts
from tractlens.plans.marts import FEATURES, TERM_NAMES
from tractlens.session import materialize

log = logging.getLogger(__name__)

FIT_METRICS = ["n", "k", "sse", "sst", "mse", "r2", "adj_r2", "adj_r2_reference"]
COEFFICIENT_COLUMNS = ["position", "term", "coefficient", "std_error", "t_statistic",
                       "p_value"]


def rate_ols(model_rows: DataFrame, groups=()) -> DataFrame:
    """Rate regression per group (or overall), including rejected groups' reasons."""
    return ols_fit(model_rows, "y", FEATURES, TERM_NAMES, groups)


def fitted_terms(fit: DataFrame) -> DataFrame:
    """Rows of groups that could be fitted."""
    return fit.where(F.col("reason").isNull())


def rejection_reasons(fit: DataFrame) -> DataFrame:
    """Groups left without a fit, and why (too few rows or a rank-deficient design)."""
    return fit.where(F.col("reason").isNotNull())


def rate_ols_coefficients(fit: DataFrame) -> DataFrame:
    return fitted_terms(fit).select(*COEFFICIENT_COLUMNS)


def rate_ols_fit_metrics(fit: DataFrame) -> DataFrame:
    return fitted_terms(fit).where(F.col("position") == 0).select(*FIT_METRICS)


def collect_coefficients(fit: DataFrame) -> list[float] | None:
    """The fitted coefficient vector (intercept first), or None with the reason logged."""
    rows = fit.select("position", "coefficient", "reason").collect()
    reasons = [r["reason"] for r in rows if r["reason"] is not None]
    if reasons:
        log.warning("rate regression rejected: %s", "; ".join(reasons))
        return None
    return [r["coefficient"] for r in sorted(rows, key=lambda r: r["position"])]


def rate_ols_residuals(model_rows: DataFrame, coefficients: list[float] | None) -> DataFrame:
    """Fitted rate and residual per model row, from the collected coefficients."""
    if coefficients is None:
        return model_rows.limit(0).select(
            "enterprise", "record_num_sf_ctf", F.col("y").alias("rate_orig"),
            F.lit(None).cast("double").alias("fitted"), F.lit(None).cast("double").alias("residual"))
    fitted = margin(coefficients[0], coefficients[1:], FEATURES)
    return model_rows.select("enterprise", "record_num_sf_ctf", F.col("y").alias("rate_orig"),
                             fitted.alias("fitted")).withColumn(
        "residual", F.col("rate_orig") - F.col("fitted"))


def rate_median(model_rows: DataFrame) -> DataFrame:
    """Exact median note rate over all model rows; null when there are none."""
    med = exact_percentiles(model_rows, [], "y", [0.5], ["median_rate"]).select("median_rate")
    return model_rows.agg(F.count(F.lit(1)).alias("n")).select(
        "n", med.scalar().alias("median_rate"))


def high_rate_labels(model_rows: DataFrame) -> DataFrame:
    """1 when the rate is strictly above the median of all model rows, else 0."""
    median = rate_median(model_rows).select("median_rate").scalar()
    return model_rows.select("enterprise", "record_num_sf_ctf", F.col("y").alias("rate_orig"),
                             (F.col("y") > median).cast("int").alias("high_rate"))


def holdout_flag(seed: int = 42, test_share: float = 0.2) -> F.Column:
    """Test membership from a seeded hash of the loan key alone.

    The 64-bit hash of (seed, enterprise, record number) is mapped to [0, 1);
    rows below ``test_share`` are test rows. Membership never depends on row
    order, partitioning or the other rows, so reruns give the same split.
    """
    h = F.xxhash64(F.lit(seed), F.col("enterprise"), F.col("record_num_sf_ctf"))
    return (F.pmod(h, F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)) < test_share


def holdout_split(model_rows: DataFrame, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    return model_rows.select("enterprise", "record_num_sf_ctf",
                             holdout_flag(seed, test_share).alias("is_test"))


def labelled_rows(model_rows: DataFrame, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Model rows with the above-median label and the test flag."""
    median = rate_median(model_rows).select("median_rate").scalar()
    return model_rows.withColumn("high_rate", (F.col("y") > median).cast("int")).withColumn(
        "is_test", holdout_flag(seed, test_share))


class HighRateModel:
    """Logistic model of the above-median label, fitted once on the training rows."""

    def __init__(self, model_rows: DataFrame, seed: int = 42, test_share: float = 0.2,
                 labelled: DataFrame | None = None):
        # The fit passes over the rows many times: store them once.
        self.rows = (labelled if labelled is not None
                     else materialize(labelled_rows(model_rows, seed, test_share)))
        train = self.rows.where(~F.col("is_test"))
        self.intercept, self.coefficients, self.n_train = fit_logistic(
            train, "high_rate", FEATURES)

    @classmethod
    def from_labelled(cls, labelled: DataFrame) -> "HighRateModel":
        """Fit on a stored table whose rows already carry ``high_rate`` and ``is_test``."""
        return cls(labelled, labelled=labelled)

    def fit_table(self) -> DataFrame:
        spark = self.rows.sparkSession
        rows = [(0, TERM_NAMES[0], self.intercept, self.n_train)] + [
            (i + 1, TERM_NAMES[i + 1], c, self.n_train) for i, c in enumerate(self.coefficients)]
        return spark.createDataFrame(rows, "position int, term string, coefficient double, "
                                           "n_train bigint")

    def holdout_accuracy(self) -> DataFrame:
        pred = (margin(self.intercept, self.coefficients, FEATURES) > 0).cast("int")
        test = self.rows.where(F.col("is_test"))
        return test.agg(F.count(F.lit(1)).alias("n_test"),
                        F.avg((pred == F.col("high_rate")).cast("double")).alias("accuracy"))

    def feature_ranking(self) -> DataFrame:
        ranked = sorted(range(len(self.coefficients)),
                        key=lambda i: (-abs(self.coefficients[i]), i))
        rows = [(r + 1, TERM_NAMES[i + 1], self.coefficients[i], abs(self.coefficients[i]))
                for r, i in enumerate(ranked)]
        return self.rows.sparkSession.createDataFrame(
            rows, "rank int, term string, coefficient double, abs_coefficient double")


def dti_statistics(mart: DataFrame) -> DataFrame:
    """``analysis``, ``statistic`` and ``value`` of everything that depends on the DTI category."""
    names = ["n0", "n1", "mean0", "mean1", "difference", "t_statistic", "p_value"]
    test = pooled_ttests(mart, "area_concentrated_poverty", ["dti_cat"]).select(
        *(F.col(n).cast("double").alias(n) for n in names))
    terms = fitted_terms(rate_ols(marts.model_rows(mart)))
    return (test.unpivot([], names, "statistic", "value").withColumn("analysis", F.lit("dti_ttest"))
            .unionByName(terms.select(F.col("term").alias("statistic"),
                                      F.col("coefficient").alias("value"),
                                      F.lit("rate_regression").alias("analysis"))))


def dti_code_effect(mart: DataFrame, code: int = 99) -> DataFrame:
    """The same statistics with a DTI code as the number it is, and as a missing value.

    A statistic that neither way gives, as without a unique fit, is listed with nulls.
    """
    missing = mart.withColumn("dti_cat", F.when(F.col("dti_cat") != code, F.col("dti_cat")))
    wanted = mart.sparkSession.createDataFrame(
        [("dti_ttest", n) for n in ("n0", "n1", "mean0", "mean1", "difference", "t_statistic",
                                    "p_value")] + [("rate_regression", t) for t in TERM_NAMES],
        "analysis string, statistic string")
    for name, rows in (("as_coded", mart), ("as_missing", missing)):
        found = dti_statistics(rows).withColumnRenamed("value", name)
        wanted = wanted.join(found, ["analysis", "statistic"], "left")
    return wanted.select("analysis", "statistic", "as_coded", "as_missing")


def pearson_test(df: DataFrame, x: str, y: str) -> DataFrame:
    """Unweighted Pearson r across rows with its two-sided p-value (n - 2 df)."""
    stats = df.agg(F.count(F.lit(1)).alias("n_counties"),
                   F.covar_samp(x, y).alias("_cov"), F.stddev_samp(x).alias("_sx"),
                   F.stddev_samp(y).alias("_sy"))
    r = F.when((F.col("n_counties") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0),
               F.greatest(F.lit(-1.0), F.least(F.lit(1.0),
                          F.col("_cov") / (F.col("_sx") * F.col("_sy")))))
    out = stats.withColumn("r", r)
    t = F.when((F.col("n_counties") >= 3) & (F.abs(F.col("r")) < 1),
               F.col("r") * F.sqrt((F.col("n_counties") - 2) / (1 - F.col("r") * F.col("r"))))
    out = out.withColumn("t_statistic", t).withColumn(
        "p_value",
        F.when((F.col("n_counties") >= 3) & (F.abs(F.col("r")) == 1), F.lit(0.0))
        .otherwise(student_t_two_sided_p("t_statistic", "cast(n_counties - 2 as double)")))
    return out.select("n_counties", "r", "t_statistic", "p_value")
