"""Jobs compared with their reference SQL on DuckDB over the same raw tables."""

import decimal
import math
import os

import duckdb
import pytest

from tractlens import jobs
from tractlens.plans import questions, quality, reports, warehouse

CASES = [
    ("scope_row_counts", jobs.scope_row_counts, quality.SCOPE_ROW_COUNTS_SQL),
    ("dim_borrower_build", jobs.dim_borrower_build, warehouse.DIM_BORROWER_SQL),
    ("dim_enterprise_build", jobs.dim_enterprise_build, warehouse.DIM_ENTERPRISE_SQL),
    ("loan_volume_by_county", jobs.loan_volume_by_county, reports.LOAN_VOLUME_BY_COUNTY_SQL),
    ("underserved_share", jobs.underserved_share, reports.UNDERSERVED_SHARE_SQL),
    ("overview_kpis", jobs.overview_kpis, reports.OVERVIEW_KPIS_SQL),
    ("dim_state_build", jobs.dim_state_build, warehouse.DIM_STATE_SQL),
    ("dim_cbsa_build", jobs.dim_cbsa_build, warehouse.DIM_CBSA_SQL),
    ("dim_county_build", jobs.dim_county_build, warehouse.DIM_COUNTY_SQL),
    ("dim_tract_build", jobs.dim_tract_build, warehouse.DIM_TRACT_SQL),
    ("tract_attribute_conflicts", jobs.tract_attribute_conflicts,
     quality.TRACT_ATTRIBUTE_CONFLICTS_SQL),
    ("county_coverage_check", jobs.county_coverage_check, quality.COUNTY_COVERAGE_SQL),
    ("race_mix_by_tract", jobs.race_mix_by_tract, questions.RACE_MIX_BY_TRACT_SQL),
    ("unmatched_lookups", jobs.unmatched_lookups, quality.UNMATCHED_LOOKUPS_SQL),
    ("duplicate_loan_records", jobs.duplicate_loan_records, quality.DUPLICATE_LOAN_RECORDS_SQL),
]
TABLES = ["ent1_loans", "ent2_loans", "county_lookup", "metro_lookup", "delinq_30_89_wide",
          "delinq_90_plus_wide"]


def _rows(frame):
    out = []
    for row in frame.itertuples(index=False):
        vals = []
        for v in row:
            if isinstance(v, decimal.Decimal):
                v = float(v)
            if v is None or (isinstance(v, float) and math.isnan(v)) or v is getattr(
                    __import__("pandas"), "NA"):
                vals.append(None)
            elif isinstance(v, float) and v.is_integer():
                vals.append(int(v))
            elif isinstance(v, float):
                vals.append(round(v, 12))
            else:
                vals.append(int(v) if hasattr(v, "item") and not isinstance(v, str) else v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_equals_reference_sql(spark, data_dir, scale, name, job, sql):
    folder = f"{data_dir}/{scale}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = con.execute(sql).df()
    got = job(spark, folder).toPandas()
    assert list(got.columns) == list(expected.columns)
    assert _rows(got) == _rows(expected)
