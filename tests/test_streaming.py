"""Streaming jobs: the final tables equal the batch jobs, across batches and restarts."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from tractlens import jobs
from tractlens.streaming import ingest
from tractlens.workload import Scope


def _parts(path, parts):
    """The table's rows in ``parts`` slices, the first slice's rows repeated in the last."""
    table = pq.read_table(path)
    n = table.num_rows
    slices = [table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
              for i in range(parts)]
    slices[-1] = pa.concat_tables([slices[-1], slices[0].slice(0, 25)])
    return slices


def _arrive(folder, slices, start, stop):
    os.makedirs(folder, exist_ok=True)
    for i in range(start, stop):
        pq.write_table(slices[i], f"{folder}/part-{i:03d}.parquet")


def test_loan_scope_ingest_survives_restart_and_late_copies(spark, sf001):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s1 = _parts(f"{sf001}/ent1_loans.parquet", 3)
    s2 = _parts(f"{sf001}/ent2_loans.parquet", 2)
    files = {"ent1_loans": f"{src}/ent1", "ent2_loans": f"{src}/ent2"}
    _arrive(files["ent1_loans"], s1, 0, 2)
    _arrive(files["ent2_loans"], s2, 0, 1)
    ingest.loan_scope_ingest(spark, files, out, 17, 16980)
    _arrive(files["ent1_loans"], s1, 2, 3)
    _arrive(files["ent2_loans"], s2, 1, 2)
    final = ingest.loan_scope_ingest(spark, files, out, 17, 16980)
    again = ingest.loan_scope_ingest(spark, files, out, 17, 16980)
    batch = jobs.workload(spark, sf001, Scope()).extract
    assert final.count() == again.count() == batch.count()
    assert final.exceptAll(batch).count() == 0 and batch.exceptAll(final).count() == 0


def test_county_counts_stream_matches_batch(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = [f"{sf001}/ent1_loans.parquet", f"{sf001}/ent2_loans.parquet"]
    got = ingest.county_loan_counts(spark, paths, out)
    national = jobs.workload(spark, sf001).national
    expected = (national.where("state_fips IS NOT NULL AND county_fips IS NOT NULL")
                .groupBy("state_fips", "county_fips").count())
    joined = got.join(expected, ["state_fips", "county_fips"], "full")
    assert joined.where("loans IS NULL OR count IS NULL OR loans != count").count() == 0


def test_delinquency_unpivot_stream_equals_batch(spark, sf001):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    w = jobs.workload(spark, sf001)
    series = {}
    for kind, name in [("30_89", "delinq_30_89_wide"), ("90_plus", "delinq_90_plus_wide")]:
        table = pq.read_table(f"{sf001}/{name}.parquet")
        n = table.num_rows
        folder = f"{src}/{name}"
        os.makedirs(folder)
        pq.write_table(table.slice(n // 2), f"{folder}/part-000.parquet")
        series[kind] = folder
        ingest.delinquency_unpivot(spark, {kind: folder}, w.county_keys, f"{out}/{kind}")
        pq.write_table(table.slice(0, n // 2), f"{folder}/part-001.parquet")
    got = None
    for kind, folder in series.items():
        part = ingest.delinquency_unpivot(spark, {kind: folder}, w.county_keys, f"{out}/{kind}")
        got = part if got is None else got.unionByName(part)
    batch = w.fact_delinquency
    assert got.count() == batch.count()
    assert got.exceptAll(batch).count() == 0
