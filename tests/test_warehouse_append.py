"""Adding a loan release to a stored warehouse, compared with a build from both files."""

from dataclasses import replace

import pytest

from tractlens import jobs
from tractlens.schemas import PROFILE_ATTRS, WAREHOUSE_TABLES
from tractlens.session import new_run_id, shared_folder
from tractlens.sources import store
from tractlens.sources.tables import RawTables
from tractlens.workload import Workload

TABLES = [n for n in WAREHOUSE_TABLES if n != "fact_delinquency"]


def described(tables):
    """Every loan with the profile, tract and county codes that its ids lead to."""
    rows = (tables["fact_loans"].join(tables["dim_borrower"], "borrower_id")
            .join(tables["dim_tract"], "tract_id").join(tables["dim_county"], "county_id")
            .select("loan_id", "rate_orig", "tract_2020", "county_fips", "county_name", *PROFILE_ATTRS))
    return sorted(map(tuple, rows.collect()), key=str)


@pytest.fixture(scope="module")
def appended(spark, sf001):
    raw = RawTables.in_folder(sf001)
    root = f"{shared_folder(spark)}/append-test-{new_run_id()}"
    first = Workload(spark, replace(raw, ent2_loans=None)).warehouse_tables()
    store.write_tables(spark, root, {n: first[n] for n in TABLES})
    before = {n: df.collect() for n, df in store.read_tables(spark, root, TABLES).items()}
    jobs.append_loan_release(Workload(spark, replace(raw, ent1_loans=None)), root)
    return root, before


def test_stored_rows_keep_their_ids_and_loans_their_meaning(spark, sf001, appended):
    root, before = appended
    after = store.read_tables(spark, root, TABLES)
    for name, rows in before.items():
        now = set(map(tuple, after[name].collect()))
        assert set(map(tuple, rows)) <= now
        ids = [r[0] for r in now]
        assert len(set(ids)) == len(ids)
        if name.startswith("dim"):
            assert sorted(ids) == list(range(1, len(ids) + 1))
    assert len(before["fact_loans"]) < after["fact_loans"].count()
    assert described(after) == described(jobs.workload(spark, sf001).warehouse_tables())


def test_a_second_append_changes_nothing(spark, sf001, appended):
    root, _ = appended
    first = {n: set(map(tuple, df.collect()))
             for n, df in store.read_tables(spark, root, TABLES).items()}
    release = Workload(spark, replace(RawTables.in_folder(sf001), ent1_loans=None))
    again = jobs.append_loan_release(release, root)
    assert again.count() == len(first["fact_loans"])
    for name, df in store.read_tables(spark, root, TABLES).items():
        assert set(map(tuple, df.collect())) == first[name]
