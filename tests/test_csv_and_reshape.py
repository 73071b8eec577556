import tempfile
from pyspark.sql import types as T

from tests.helpers import county_lookup, typed_loans
from tractlens.plans import warehouse as wh
from tractlens.sources.csv_io import scan_csv, sink_csv, wide_series_from_csv

# Made-up wide delinquency file in the delivered CSV layout.
WIDE_CSV = """RegionType,State,Name,FIPSCode,2024-12,2025-01,Notes
County,IL,Alpha County,'17031',2.5,2.7,x
County,IL,Beta County,'17043',1.4,,x
County,IN,Gamma County,'18031',3.0,3.1,x
National,,All,-----,1.9,2.0,x
"""


def _write(text):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/data.csv", "w") as fh:
        fh.write(text)
    return f"{folder}/data.csv"


def test_wide_csv_unpivots_in_scope_counties(spark):
    wide = wide_series_from_csv(spark, _write(WIDE_CSV))
    loans = typed_loans(spark, [dict(record_num_sf_ctf=1, county_fips=31),
                                dict(record_num_sf_ctf=2, county_fips=43)])
    lookup = county_lookup(spark)
    counties = wh.county_keys(loans, wh.dim_state(loans, lookup), lookup)
    rows = wh.delinquency_long(wide, counties, "90_plus").collect()
    assert len(rows) == 4
    assert sum(r["delinquency_rate"] is None for r in rows) == 1
    assert "notes" not in wh.delinquency_long(wide, counties, "90_plus").columns


def test_csv_headers_trimmed_and_integers_through_decimal(spark):
    path = _write(" ltv ,dti_cat\n80.5,31.0\n81,x\n")
    df = scan_csv(spark, ["/no/such/file.csv", path],
                  [("ltv", T.DecimalType(6, 2)), ("dti_cat", T.IntegerType())])
    assert df.columns == ["ltv", "dti_cat"]
    assert [r["dti_cat"] for r in df.collect()] == [31, None]


def test_csv_round_trip(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    sink_csv(df, out)
    back = scan_csv(spark, out, [("k", T.IntegerType()), ("v", T.StringType())])
    assert sorted(map(tuple, back.collect()), key=repr) == sorted([(1, "a"), (2, None)], key=repr)
