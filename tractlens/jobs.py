"""Entry points: one function per job, each taking (spark, folder).

``folder`` holds the six raw input tables as ``<name>.parquet``. Each
function builds its plan over those tables and returns a DataFrame. Jobs
that store results (extracts, the warehouse, answer sets, streams) write
below the session's shared folder, ``spark.checkpoint.dir``, in versioned
and commit-marked runs (see ``tractlens.sources.store``).
"""

from __future__ import annotations

import hashlib
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.plans import (analysis, append, national, originations, quality, questions,
                             reports)
from tractlens.plans import warehouse as wh
from tractlens.schemas import EXTRACT_COLUMNS, WAREHOUSE_TABLES
from tractlens.session import materialize, new_run_id, shared_folder
from tractlens.sources import loans as loan_source
from tractlens.sources import store
from tractlens.sources.csv_io import export_tables
from tractlens.sources.delinquency import county_rows
from tractlens.sources.loans import one_per_record, with_origination
from tractlens.sources.tables import RawTables
from tractlens.sources.tables import input_inventory as _inventory
from tractlens.streaming import ingest
from tractlens.workload import Scope, Workload

log = logging.getLogger(__name__)


def workload(spark: SparkSession, folder: str, scope: Scope = Scope()) -> Workload:
    return Workload(spark, RawTables.in_folder(folder), scope)


def _summary(spark: SparkSession, key: str, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), f"{key} string, row_count bigint")


# Loading and scoping ----------------------------------------------------------

def input_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Readability, row and column counts of each raw input; failures are reported per input."""
    return _inventory(spark, RawTables.in_folder(folder))


def loan_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Both loan files as one typed table of the 24 used columns, repeats kept."""
    return workload(spark, folder).loaded


def loan_scope_extract(spark: SparkSession, folder: str, scope: Scope = Scope()) -> DataFrame:
    """In-scope loans, one row per loan, written as one output per enterprise."""
    w = workload(spark, folder, scope)
    root = f"{shared_folder(spark)}/loan_scope_extract"
    run_id = store.write_tables(spark, root, {"loans": w.extract},
                                partition_by={"loans": ["enterprise"]})
    return store.read_tables(spark, root, ["loans"], run_id, like={"loans": w.extract})[
        "loans"].select(*EXTRACT_COLUMNS)


def scope_row_counts(spark: SparkSession, folder: str, scope: Scope = Scope()) -> DataFrame:
    """Rows read, in the state and in scope per enterprise, auditing the scope filter."""
    w = workload(spark, folder, scope)
    return quality.scope_row_counts(w.loaded, scope.state_fips, scope.cbsa_metro_code,
                                    len(EXTRACT_COLUMNS))


def borrower_extract_build(spark: SparkSession, folder: str) -> DataFrame:
    """Every in-scope loan with its five borrower profile attributes."""
    return wh.borrower_extract(workload(spark, folder).in_scope)


# Warehouse tables -------------------------------------------------------------

def dim_state_build(spark: SparkSession, folder: str) -> DataFrame:
    return workload(spark, folder).dim_state


def dim_cbsa_build(spark: SparkSession, folder: str) -> DataFrame:
    """Metro areas of the in-scope loans; codes without a name are left out, and logged."""
    w = workload(spark, folder)
    unnamed = w.area_codes.select("cbsa_metro_code").distinct().join(w.dim_cbsa, "cbsa_metro_code",
                                                                     "left_anti")
    for r in unnamed.where(F.col("cbsa_metro_code").isNotNull()).collect():
        log.warning("metro code %d is not in the lookup and left out of dim_cbsa", r[0])
    return w.dim_cbsa


def dim_enterprise_build(spark: SparkSession, folder: str) -> DataFrame:
    return workload(spark, folder).dim_enterprise


def dim_county_build(spark: SparkSession, folder: str) -> DataFrame:
    return workload(spark, folder).dim_county


def dim_tract_build(spark: SparkSession, folder: str) -> DataFrame:
    return workload(spark, folder).dim_tract


def dim_borrower_build(spark: SparkSession, folder: str) -> DataFrame:
    return workload(spark, folder).dim_borrower


def _log_unmatched(w: Workload, counts: DataFrame | None = None) -> DataFrame:
    """Count in-scope loans left without each id (unless given), and log the counts."""
    counts = quality.unmatched_lookups(w.resolved) if counts is None else counts
    for r in counts.collect():
        if r["unmatched"]:
            log.warning("%d of %d in-scope loans have no %s and are left out of fact_loans",
                        r["unmatched"], r["total"], r["id_name"])
    return counts


def fact_loans_build(spark: SparkSession, folder: str) -> DataFrame:
    """Loan fact; loans whose ids cannot be resolved are left out, and counted in the log."""
    w = workload(spark, folder)
    _log_unmatched(w)
    return w.fact_loans


def delinquency_extract_build(spark: SparkSession, folder: str) -> DataFrame:
    """County rows of both wide series whose cleaned code is in scope, still wide.

    Adds ``delinquency_type`` and the cleaned 5-digit ``fips``; month columns
    stay as delivered.
    """
    w = workload(spark, folder)
    codes = w.county_keys.select(F.col("county_geoid").alias("fips"))
    frames = []
    for kind, name in [("30_89", "delinq_30_89_wide"), ("90_plus", "delinq_90_plus_wide")]:
        frames.append(county_rows(w.raw(name)).join(codes, "fips", "left_semi")
                      .withColumn("delinquency_type", F.lit(kind)))
    return frames[0].unionByName(frames[1], allowMissingColumns=True)


def fact_delinquency_build(spark: SparkSession, folder: str) -> DataFrame:
    return workload(spark, folder).fact_delinquency


def loan_mart_build(spark: SparkSession, folder: str) -> DataFrame:
    return workload(spark, folder).loan_mart


def delinquency_mart_build(spark: SparkSession, folder: str) -> DataFrame:
    return workload(spark, folder).delinquency_mart


# The delinquency fact is stored by type: questions about 90+ day rates read
# only that partition.
WAREHOUSE_PARTITIONS = {"fact_delinquency": ["delinquency_type"]}


def build_warehouse(w: Workload, root: str, run_id: str | None = None) -> DataFrame:
    """Write the eight typed tables as one committed run and report rows and violations.

    The in-scope loans are already materialized; each table is written once
    and the validation report runs over the tables as written. The counts of
    loans left without an id are stored in the same run.
    """
    spark = w.spark
    # Loans left out of the fact for want of an id are counted, logged and
    # stored with the run.
    tables = {**w.warehouse_tables(), "unmatched_lookups": quality.unmatched_lookups(w.resolved)}
    run_id = store.write_tables(spark, root, tables, run_id=run_id,
                                partition_by=WAREHOUSE_PARTITIONS)
    _log_unmatched(w, store.read_tables(spark, root, ["unmatched_lookups"], run_id)
                   ["unmatched_lookups"])
    written = store.read_tables(spark, root, WAREHOUSE_TABLES, run_id, like=tables)
    report = quality.validation_report(written, w.in_scope_raw(), w.delinquency_cells(),
                                       w.county_keys)
    counts = {n: df.count() for n, df in written.items()}
    violations = {r["table_name"]: r["count"]
                  for r in report.groupBy("table_name").count().collect()}
    rows = [(n, counts[n], int(violations.get(n, 0))) for n in WAREHOUSE_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, violations bigint")


def warehouse_root(spark: SparkSession, folder: str, scope: Scope = Scope()) -> str:
    """Store of the warehouse built from one input folder and scope."""
    key = f"{folder.rstrip('/')}|{scope.state_fips}|{scope.cbsa_metro_code}"
    key += "|others" if scope.other_metros else ""
    return f"{shared_folder(spark)}/warehouse/{hashlib.sha1(key.encode()).hexdigest()[:16]}"


def warehouse_build(spark: SparkSession, folder: str, scope: Scope = Scope()) -> DataFrame:
    """Build, validate and write the warehouse; one row per table with rows and violations."""
    return build_warehouse(workload(spark, folder, scope), warehouse_root(spark, folder, scope))


def append_loan_release(w: Workload, root: str) -> DataFrame:
    """Add the loans of a new release to the warehouse stored at ``root``; returns the loan fact.

    ``w`` reads the release as its loan files. Stored dimension rows keep
    their ids, new keys get the next ones, and only the new loans are written:
    the stored fact's files stay as they are and are read along with the new
    ones. Loans already stored are left alone, so a repeated append changes
    nothing. Delinquency rows of new counties come with the next full build.
    """
    spark = w.spark
    last = store.latest_run(spark, root)
    if last is None:
        raise FileNotFoundError(f"no warehouse to extend under {root}")
    names = [n for n in WAREHOUSE_TABLES if n != "fact_delinquency"]
    stored = store.read_tables(spark, root, names, last)
    release = append.ReleaseTables(w, stored)
    new_loans = release.fact_loans.join(stored["fact_loans"].select("loan_id"), "loan_id",
                                        "left_anti").select(*stored["fact_loans"].columns)
    tables = {**release.dimensions(), "fact_loans": new_loans,
              "unmatched_lookups": quality.unmatched_lookups(release.resolved)}
    run_id = new_run_id()
    earlier = store.table_parts(spark, root, last)
    parts = {"fact_loans": [*earlier.get("fact_loans", [last]), run_id],
             "fact_delinquency": earlier.get("fact_delinquency", [last])}
    store.write_tables(spark, root, tables, run_id, parts=parts)
    written = store.read_tables(spark, root, ["fact_loans", "unmatched_lookups"], run_id)
    _log_unmatched(w, written["unmatched_lookups"])
    return written["fact_loans"]


def csv_warehouse_build(spark: SparkSession, folder: str, scope: Scope = Scope()) -> DataFrame:
    """Build the warehouse from CSV files and export its tables as CSV.

    ``folder`` holds the six inputs as ``<name>.csv``. The export lies below
    ``csv`` in the store of the warehouse and replaces the one before it.
    """
    root = warehouse_root(spark, folder, scope)
    report = build_warehouse(Workload(spark, RawTables.in_folder(folder, ".csv"), scope), root)
    export_tables(spark, f"{root}/csv", store.read_tables(spark, root, WAREHOUSE_TABLES))
    return report


def warehouse_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every key, foreign-key, not-null and type violation of the built warehouse."""
    w = workload(spark, folder)
    return quality.validation_report(stored_facts(w), w.in_scope_raw(),
                                     w.delinquency_cells(), w.county_keys)


# Checks ---------------------------------------------------------------------------

def stored_facts(w: Workload) -> dict[str, DataFrame]:
    """The warehouse tables with the loan fact stored, for checks that read it many times."""
    return {**w.warehouse_tables(), "fact_loans": materialize(w.fact_loans)}


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    w = workload(spark, folder)
    return quality.null_profile({"loan_file_load": w.loaded, "fact_loans": w.fact_loans,
                                 "fact_delinquency": w.fact_delinquency})


def unmatched_lookups(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unmatched_lookups(workload(spark, folder).resolved)


def key_uniqueness_violations(spark: SparkSession, folder: str) -> DataFrame:
    w = workload(spark, folder)
    return quality.key_uniqueness_violations(w.loaded, stored_facts(w))


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.foreign_key_violations(stored_facts(workload(spark, folder)))


def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.not_null_violations(workload(spark, folder).warehouse_tables())


def type_conformance_violations(spark: SparkSession, folder: str) -> DataFrame:
    w = workload(spark, folder)
    return quality.type_conformance_violations(w.raw_loan_files(), w.county_lookup,
                                               w.metro_lookup)


def duplicate_loan_records(spark: SparkSession, folder: str, scope: Scope = Scope()) -> DataFrame:
    """Records delivered more than once; their copies are set aside for review.

    Every row of a repeated record is written to a quarantine run below the
    shared folder; downstream jobs keep one copy of identical repeats.
    """
    w = workload(spark, folder, scope)
    files = list(w.raw_loan_files().values())
    repeated = materialize(quality.repeated_records(files))
    copies = [quality.rows_of_records(df, repeated) for df in files]
    root, run_id = f"{shared_folder(spark)}/quarantine/duplicate_loan_records", new_run_id()

    def stored(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(store.run_path(root, run_id, name))
        return spark.read.schema(df.schema).parquet(store.run_path(root, run_id, name))

    rows = stored("repeated_rows", reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), copies))
    report = stored("report", quality.duplicate_records([rows], scope.state_fips,
                                                        scope.cbsa_metro_code))
    store.commit(spark, root, run_id, ["repeated_rows", "report"])
    return report


def tract_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.tract_attribute_conflicts(wh.tract_attribute_sets(workload(spark, folder).in_scope))


def county_coverage_check(spark: SparkSession, folder: str) -> DataFrame:
    w = workload(spark, folder)
    return quality.county_coverage(w.extract, w.raw("delinq_30_89_wide"),
                                   w.raw("delinq_90_plus_wide"))


# Business questions -------------------------------------------------------------

def _question(name: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return questions.QUESTIONS[name](workload(spark, folder).warehouse_tables())
    run.__name__ = name
    run.__doc__ = questions.QUESTIONS[name].__doc__
    return run


county_loan_summary = _question("county_loan_summary")
serious_delinquency_trend = _question("serious_delinquency_trend")
rate_by_minority_pct = _question("rate_by_minority_pct")
ltv_by_poverty = _question("ltv_by_poverty")
income_by_tract = _question("income_by_tract")
race_mix_by_tract = _question("race_mix_by_tract")
dti_by_poverty = _question("dti_by_poverty")
delinquency_by_county_type = _question("delinquency_by_county_type")
rate_by_poverty = _question("rate_by_poverty")
serious_delinquency_ranking = _question("serious_delinquency_ranking")
terms_by_enterprise_poverty = _question("terms_by_enterprise_poverty")
county_terms_vs_delinquency = _question("county_terms_vs_delinquency")


def answer_questions(spark: SparkSession, warehouse: dict, root: str) -> DataFrame:
    """Store every answer table as one committed run; one row per question with its size."""
    answers = {name: q(warehouse) for name, q in questions.QUESTIONS.items()}
    run_id = store.write_tables(spark, root, answers)
    stored = store.read_tables(spark, root, list(answers), run_id)
    return _summary(spark, "question", {n: df.count() for n, df in stored.items()})


def business_questions_run(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse once, answer the twelve questions over the stored tables."""
    w = workload(spark, folder)
    # Not the store of the validated warehouse, whose readers take the newest run.
    root = f"{shared_folder(spark)}/question_tables"
    built = w.warehouse_tables()
    run_id = store.write_tables(spark, root, built, partition_by=WAREHOUSE_PARTITIONS)
    tables = store.read_tables(spark, root, WAREHOUSE_TABLES, run_id, like=built)
    return answer_questions(spark, tables, f"{shared_folder(spark)}/business_questions")


def scope_comparison(spark: SparkSession, folder: str, metro: Scope = Scope(),
                     rest: Scope = Scope(other_metros=True)) -> DataFrame:
    """The twelve answers for two scopes side by side, by default a metro area and the rest of
    its state. Loans in metro areas without a name count as well."""
    tables = {}
    for name, scope in (("metro", metro), ("rest", rest)):
        w = workload(spark, folder, scope)
        tables[name] = {**w.warehouse_tables(),
                        "fact_loans": materialize(wh.fact_loans(w.resolved, named_metros=False)),
                        "fact_delinquency": materialize(w.fact_delinquency)}
    return questions.compare_answers(tables)


# Reports ------------------------------------------------------------------------

def overview_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.overview_kpis(workload(spark, folder).loan_mart)


def loan_volume_by_county(spark: SparkSession, folder: str) -> DataFrame:
    return reports.loan_volume_by_county(workload(spark, folder).loan_mart)


def underserved_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.underserved_share(workload(spark, folder).loan_mart)


def cohort_means(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cohort_means(workload(spark, folder).loan_mart)


def rate_distribution(spark: SparkSession, folder: str, bins: int = 50) -> DataFrame:
    return reports.rate_distribution(workload(spark, folder).loan_mart, bins)


def cohort_ttests(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cohort_ttests(workload(spark, folder).loan_mart)


def cohort_significance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cohort_significance(reports.cohort_ttests(workload(spark, folder).loan_mart))


def county_options(spark: SparkSession, folder: str) -> DataFrame:
    return reports.county_options(workload(spark, folder).delinquency_mart)


def delinquency_series(spark: SparkSession, folder: str, counties: list[str] | None = None
                       ) -> DataFrame:
    w = workload(spark, folder)
    names = reports.default_counties(w.county_lookup) if counties is None else counties
    return reports.delinquency_series(w.delinquency_mart, names)


def delinquency_heatmap(spark: SparkSession, folder: str, counties: list[str] | None = None
                        ) -> DataFrame:
    w = workload(spark, folder)
    names = reports.default_counties(w.county_lookup) if counties is None else counties
    return reports.delinquency_heatmap(w.delinquency_mart, names)


def delinquency_heatmap_matrix(spark: SparkSession, folder: str,
                               counties: list[str] | None = None) -> DataFrame:
    """Mean 90+ day delinquency, one row per county and one column per year of the series."""
    return reports.delinquency_heatmap_matrix(workload(spark, folder).delinquency_mart, counties,
                                              range(2008, 2026))


def county_cohort_ttests(spark: SparkSession, folder: str) -> DataFrame:
    """Underserved-versus-other t-tests on rate, LTV, DTI and income within each county."""
    return reports.county_cohort_ttests(workload(spark, folder).loan_mart)


def delinquency_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Mean 90+ day rate per county and year with its change from the prior year."""
    return reports.delinquency_year_over_year(workload(spark, folder).delinquency_mart)


def dashboard_value_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The texts on the dashboard's cards and bars."""
    mart = materialize(workload(spark, folder).loan_mart)
    return reports.dashboard_value_labels(reports.overview_kpis(mart), reports.cohort_means(mart))


def dti_code_99_effect(spark: SparkSession, folder: str) -> DataFrame:
    """What changes when DTI code 99, not available, counts as missing."""
    return analysis.dti_code_effect(materialize(workload(spark, folder).loan_mart))


def enterprise_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return reports.enterprise_comparison(workload(spark, folder).loan_mart)


def county_risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    w = workload(spark, folder)
    return reports.county_risk_profile(w.loan_mart, w.delinquency_mart)


def rate_distribution_by_minority(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rate_distribution_by_minority(workload(spark, folder).loan_mart)


def delinquency_by_underserved(spark: SparkSession, folder: str) -> DataFrame:
    w = workload(spark, folder)
    return reports.delinquency_by_underserved(
        reports.county_risk_profile(w.loan_mart, w.delinquency_mart))


def leverage_by_demographic(spark: SparkSession, folder: str, attr: str = "race1_borr"
                            ) -> DataFrame:
    w = workload(spark, folder)
    return reports.leverage_by_demographic(w.fact_loans, w.dim_borrower, attr)


def lending_activity_by_area(spark: SparkSession, folder: str) -> DataFrame:
    return reports.lending_activity_by_area(workload(spark, folder).loan_mart)


def regression_table(spark: SparkSession, folder: str) -> DataFrame:
    return reports.regression_table(analysis.rate_ols(workload(spark, folder).model_rows()))


def dashboard_datasets_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build both marts once, fit the rate model once, store every dashboard dataset."""
    w = workload(spark, folder)
    base = shared_folder(spark)
    marts_root = f"{base}/marts"
    run_id = store.write_tables(spark, marts_root, {"loan_mart": w.loan_mart,
                                                    "delinquency_mart": w.delinquency_mart})
    m = store.read_tables(spark, marts_root, ["loan_mart", "delinquency_mart"], run_id)
    mart, dmart = m["loan_mart"], m["delinquency_mart"]
    fit = _stored(spark, f"{base}/rate_model", "fit", analysis.rate_ols(analysis_rows(mart)))
    names = reports.default_counties(w.county_lookup)
    datasets = {
        "overview_kpis": reports.overview_kpis(mart),
        "loan_volume_by_county": reports.loan_volume_by_county(mart),
        "underserved_share": reports.underserved_share(mart),
        "cohort_means": reports.cohort_means(mart),
        "rate_distribution": reports.rate_distribution(mart),
        "cohort_significance": reports.cohort_significance(reports.cohort_ttests(mart)),
        "county_options": reports.county_options(dmart),
        "delinquency_series": reports.delinquency_series(dmart, names),
        "delinquency_heatmap": reports.delinquency_heatmap(dmart, names),
        "regression_table": reports.regression_table(fit),
        "enterprise_comparison": reports.enterprise_comparison(mart),
    }
    root = f"{base}/dashboard"
    run_id = store.write_tables(spark, root, datasets)
    stored = store.read_tables(spark, root, list(datasets), run_id)
    return _summary(spark, "dataset", {n: df.count() for n, df in stored.items()})


# Statistics ---------------------------------------------------------------------

def _stored(spark: SparkSession, root: str, name: str, df: DataFrame) -> DataFrame:
    """Write one table as a committed run and read it back."""
    return store.read_tables(spark, root, [name], store.write_tables(spark, root, {name: df}))[name]


def analysis_rows(mart: DataFrame) -> DataFrame:
    from tractlens.plans.marts import model_rows
    return model_rows(mart)


def rate_ols_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    fit = analysis.rate_ols(workload(spark, folder).model_rows())
    for r in analysis.rejection_reasons(fit).select("reason").collect():
        log.warning("rate regression rejected: %s", r["reason"])
    return analysis.rate_ols_coefficients(fit)


def rate_ols_fit_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.rate_ols_fit_metrics(analysis.rate_ols(workload(spark, folder).model_rows()))


def rate_ols_residuals(spark: SparkSession, folder: str) -> DataFrame:
    rows = workload(spark, folder).model_rows()
    return analysis.rate_ols_residuals(rows, analysis.collect_coefficients(analysis.rate_ols(rows)))


def rate_median(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.rate_median(workload(spark, folder).model_rows())


def high_rate_labels(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.high_rate_labels(workload(spark, folder).model_rows())


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.holdout_split(workload(spark, folder).model_rows())


def high_rate_logistic_fit(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.HighRateModel(workload(spark, folder).model_rows()).fit_table()


def high_rate_holdout_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.HighRateModel(workload(spark, folder).model_rows()).holdout_accuracy()


def high_rate_feature_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.HighRateModel(workload(spark, folder).model_rows()).feature_ranking()


def county_underserved_delinquency_correlation(spark: SparkSession, folder: str) -> DataFrame:
    w = workload(spark, folder)
    profile = reports.county_risk_profile(w.loan_mart, w.delinquency_mart)
    return analysis.pearson_test(profile, "pct_underserved", "avg_90_delinq")


def regression_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole analysis once: mart built once, one stored split for all learned results."""
    w = workload(spark, folder)
    base = shared_folder(spark)
    mroot = f"{base}/marts"
    mart = store.read_tables(spark, mroot, ["loan_mart", "delinquency_mart"],
                             store.write_tables(spark, mroot, {
                                 "loan_mart": w.loan_mart,
                                 "delinquency_mart": w.delinquency_mart}))
    # The label median and the split are fixed once, in one stored table that
    # every learned result reads.
    rows = _stored(spark, f"{base}/model_rows", "rows",
                   analysis.labelled_rows(analysis_rows(mart["loan_mart"])))
    fit = materialize(analysis.rate_ols(rows))
    model = analysis.HighRateModel.from_labelled(rows)
    results = {
        "cohort_ttests": reports.cohort_ttests(mart["loan_mart"]),
        "rate_ols_coefficients": analysis.rate_ols_coefficients(fit),
        "rate_ols_fit_metrics": analysis.rate_ols_fit_metrics(fit),
        "rate_median": analysis.rate_median(rows),
        "high_rate_labels": rows.select("enterprise", "record_num_sf_ctf",
                                        F.col("y").alias("rate_orig"), "high_rate"),
        "holdout_split": rows.select("enterprise", "record_num_sf_ctf", "is_test"),
        "high_rate_logistic_fit": model.fit_table(),
        "high_rate_holdout_accuracy": model.holdout_accuracy(),
        "high_rate_feature_ranking": model.feature_ranking(),
        "county_underserved_delinquency_correlation": analysis.pearson_test(
            reports.county_risk_profile(mart["loan_mart"], mart["delinquency_mart"]),
            "pct_underserved", "avg_90_delinq"),
    }
    root = f"{base}/analysis"
    run_id = store.write_tables(spark, root, results)
    stored = store.read_tables(spark, root, list(results), run_id)
    return _summary(spark, "result", {n: df.count() for n, df in stored.items()})


# National -------------------------------------------------------------------------

def metro_cohort_gaps(spark: SparkSession, folder: str) -> DataFrame:
    w = workload(spark, folder)
    return national.metro_cohort_gaps(w.national_doubles(), w.metro_lookup)


def national_county_loan_summary(spark: SparkSession, folder: str) -> DataFrame:
    w = workload(spark, folder)
    return national.national_county_loan_summary(w.national_doubles(), w.county_lookup)


def national_tract_summary(spark: SparkSession, folder: str) -> DataFrame:
    return national.national_tract_summary(workload(spark, folder).national_doubles())


def state_cohort_ttests(spark: SparkSession, folder: str) -> DataFrame:
    return national.state_cohort_ttests(workload(spark, folder).national_doubles())


def state_rate_ols(spark: SparkSession, folder: str) -> DataFrame:
    return national.state_rate_ols(workload(spark, folder).national_doubles())


def approx_rate_percentiles_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return national.approx_rate_percentiles_by_cohort(workload(spark, folder).loan_mart)


def approx_distinct_tracts_by_county(spark: SparkSession, folder: str) -> DataFrame:
    return national.approx_distinct_tracts_by_county(workload(spark, folder).loaded)


def approx_rate_median_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return national.approx_rate_median_by_state(workload(spark, folder).national_doubles())


def dated_loans(w: Workload) -> DataFrame:
    """Loans of the whole country, one row each, with the month and county of their record."""
    return loan_source.dated_loans(w.loaded, w.raw("loan_originations"))


def monthly_rate_vs_delinquency(spark: SparkSession, folder: str) -> DataFrame:
    w = workload(spark, folder)
    return originations.monthly_rate_vs_delinquency(
        dated_loans(w), w.raw("delinq_30_89_wide"), w.raw("delinq_90_plus_wide"))


def matched_rate_gap(spark: SparkSession, folder: str) -> DataFrame:
    return originations.matched_rate_gap(dated_loans(workload(spark, folder)))


def county_names_source(spark: SparkSession, folder: str) -> DataFrame:
    """The county of each loan that lacks its state code, by its origination record."""
    w = workload(spark, folder)
    # Repeated rows are copies, so the few loans without a state are picked first.
    unplaced = one_per_record(w.loaded.where(F.col("state_fips").isNull()))
    return originations.loans_named_by_record(with_origination(unplaced, w.originations),
                                              w.county_lookup)


def tract_unexplained_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Where borrowers pay more or less than their own finances explain, per census tract."""
    return national.tract_unexplained_rate(
        materialize(national.finance_rows(workload(spark, folder).national)))


def county_delinquency_vs_state(spark: SparkSession, folder: str) -> DataFrame:
    w = workload(spark, folder)
    return national.county_delinquency_vs_state({"30_89": w.raw("delinq_30_89_wide"),
                                                 "90_plus": w.raw("delinq_90_plus_wide")})


# Streaming ----------------------------------------------------------------------------

def streaming_loan_scope_ingest(spark: SparkSession, folder: str, scope: Scope = Scope()
                                ) -> DataFrame:
    t = RawTables.in_folder(folder)
    files = {"ent1_loans": t.ent1_loans, "ent2_loans": t.ent2_loans}
    root = ingest.stream_root(shared_folder(spark), "loan_scope_ingest",
                              [*files.values(), str(scope)])
    return ingest.loan_scope_ingest(spark, files, root, scope.state_fips, scope.cbsa_metro_code)


def streaming_county_loan_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables.in_folder(folder)
    paths = t.loan_paths()
    root = ingest.stream_root(shared_folder(spark), "county_loan_counts", paths)
    return ingest.county_loan_counts(spark, paths, root)


def streaming_delinquency_unpivot(spark: SparkSession, folder: str) -> DataFrame:
    w = workload(spark, folder)
    t = w.tables
    series = {"30_89": t.delinq_30_89_wide, "90_plus": t.delinq_90_plus_wide}
    root = ingest.stream_root(shared_folder(spark), "delinquency_unpivot",
                              [*series.values(), t.ent1_loans, t.ent2_loans, str(w.scope)])
    return ingest.delinquency_unpivot(spark, series, w.county_keys, root)
