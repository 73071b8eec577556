"""Plan shape: filters reach the scan, dimensions are broadcast, no Python UDFs."""

import pytest

from tractlens import jobs


def _plan(df):
    df.createOrReplaceTempView("plan_under_test")
    return df.sparkSession.sql("EXPLAIN FORMATTED SELECT * FROM plan_under_test").first()[0]


def test_scope_filter_is_pushed_to_the_scan(spark, sf001):
    loans = jobs.workload(spark, sf001).loaded.where("state_fips = 17 AND cbsa_metro_code = 16980")
    plan = _plan(loans)
    assert plan.count("EqualTo(state_fips,17)") == 2
    assert plan.count("EqualTo(cbsa_metro_code,16980)") == 2


def test_scan_reads_only_used_columns(spark, sf001):
    df = jobs.workload(spark, sf001).loaded.select("state_fips", "rate_orig")
    plan = _plan(df)
    assert "ReadSchema: struct<state_fips:int,rate_orig:double>" in plan


def test_questions_run_without_python_udfs(spark, sf001):
    df = jobs.county_loan_summary(spark, sf001)
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan


def test_national_tract_summary_combines_map_side(spark, sf001):
    df = jobs.national_tract_summary(spark, sf001)
    plan = _plan(df)
    assert "partial_count" in plan and "partial_avg" in plan


@pytest.fixture
def low_broadcast_limit(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "1000")
    yield
    spark.conf.set(name, before)


def test_enterprise_lookup_never_shuffles_the_loans(spark, sf001, low_broadcast_limit):
    plan = _plan(jobs.workload(spark, sf001).resolved)
    assert "hashpartitioning(enterprise#" not in plan
    assert "hashpartitioning(" in plan  # larger dimensions do go beyond the limit


def test_loan_mart_reads_stored_loans_without_a_shuffle(spark, sf001):
    assert "hashpartitioning(" not in _plan(jobs.workload(spark, sf001).loan_mart)
