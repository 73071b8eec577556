import dataclasses
import tempfile

from tractlens import jobs
from tractlens.plans import reports
from tractlens.sources.tables import RawTables, input_inventory, preview_sources


def test_inventory_and_preview_report_a_missing_input(spark, sf001):
    tables = dataclasses.replace(RawTables.in_folder(sf001),
                                 metro_lookup=tempfile.mkdtemp(prefix="run-", dir="/tmp")
                                 + "/absent.parquet")
    rows = {r["table_name"]: r for r in input_inventory(spark, tables).collect()}
    assert rows["metro_lookup"]["readable"] is False and rows["metro_lookup"]["row_count"] is None
    assert rows["ent1_loans"]["readable"] and rows["ent1_loans"]["column_count"] == 28
    previews = preview_sources(spark, tables, 5)
    assert isinstance(previews["metro_lookup"], str)
    assert previews["county_lookup"].count() == 5


def test_heatmap_matrix_matches_long_heatmap(spark, sf001):
    w = jobs.workload(spark, sf001)
    names = reports.default_counties(w.county_lookup)
    long = {(r["county_name"], r["year"]): r["mean_rate"]
            for r in reports.delinquency_heatmap(w.delinquency_mart, names).collect()}
    years = sorted({y for _, y in long})
    matrix = reports.delinquency_heatmap_matrix(w.delinquency_mart, names, years).collect()
    for row in matrix:
        for y in years:
            assert row[str(y)] == long.get((row["county_name"], y))
