"""Which rows and cells of the wide delinquency series count."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tractlens.functions.columns import conform, to_rate
from tractlens.plans import warehouse
from tractlens.streaming.ingest import delinquency_unpivot


@pytest.fixture
def wide(spark):
    """Made-up rows of a state, a metro area and a county that share one code."""
    return spark.createDataFrame(
        [("County", "'17031'", "2.1", "2.1d"), ("State", "'17031'", "7", "7"),
         ("MetroArea", "17031", "8", "8"), ("National", "-----", "9", "9")],
        "region_type string, fips_code string, m2024_01 string, m2024_02 string")


@pytest.fixture
def counties(spark):
    return spark.createDataFrame([(1, 17031)], "county_id int, county_geoid long")


def test_only_county_rows_reach_the_fact(wide, counties):
    rows = warehouse.delinquency_long(wide, counties, "90_plus").collect()
    assert sorted((r["year_month"].month, str(r["delinquency_rate"])) for r in rows) == [
        (1, "2.100"), (2, "None")]


def test_only_county_rows_reach_the_streamed_fact(spark, wide, counties, tmp_path):
    wide.write.parquet(f"{tmp_path}/wide")
    rows = delinquency_unpivot(spark, {"90_plus": f"{tmp_path}/wide"}, counties,
                               f"{tmp_path}/stream").collect()
    assert sorted((r["year_month"].month, str(r["delinquency_rate"])) for r in rows) == [
        (1, "2.100"), (2, "None")]


def test_only_plain_numbers_are_read_from_text(spark):
    texts = {"2.1d": None, "2.1f": None, "0x1p3": None, "NaN": None, "Infinity": None, "": None,
             "1,5": None, " 2.5 ": 2.5, "-.5": -0.5, "3.": 3.0, "1e1": 10.0, "+4": 4.0}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", to_rate(F.col("t")).cast("double").alias("rate"),
                     conform(F.col("t"), T.StringType(), T.DoubleType()).alias("number"),
                     conform(F.col("t"), T.StringType(), T.DecimalType(6, 2)).cast("double")
                     .alias("exact")).collect()
    for r in rows:
        assert r["rate"] == r["number"] == r["exact"] == texts[r["t"]], r["t"]
