import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tractlens.functions.columns import (conform, fips_number, fixed, rounded_mean, scientific,
                                         significance_stars, to_rate)
from tractlens.functions.stats import student_t_two_sided_p


def test_conform_numbers_text_nan_and_overflow(spark):
    df = spark.createDataFrame(
        [(" 31.0 ", 80.005, 1000.5), ("x", float("nan"), 6.125), (None, 80.0, None)],
        "s string, d double, r double")
    out = df.select(
        conform(F.col("s"), T.StringType(), T.IntegerType()).alias("i"),
        conform(F.col("d"), T.DoubleType(), T.DecimalType(6, 2)).alias("d"),
        conform(F.col("r"), T.DoubleType(), T.DecimalType(6, 3)).alias("r")).collect()
    assert [r["i"] for r in out] == [31, None, None]
    assert [None if r["d"] is None else float(r["d"]) for r in out] == [80.01, None, 80.0]
    assert [None if r["r"] is None else float(r["r"]) for r in out] == [None, 6.125, None]


def test_fips_and_rate_cells(spark):
    df = spark.createDataFrame([("'17031'", " 2.5 "), ("-----", "NA"), (" '17' ", ""),
                                ("'x1'", "2.0005")], "f string, c string")
    rows = df.select(fips_number(F.col("f")).alias("f"), to_rate(F.col("c")).alias("c")).collect()
    assert [r["f"] for r in rows] == [17031, None, 17, None]
    assert [None if r["c"] is None else float(r["c"]) for r in rows] == [2.5, None, None, 2.001]


def test_rounded_mean_is_exact_half_up(spark):
    df = spark.createDataFrame([(80.00,), (80.01,)], "v double").select(
        F.col("v").cast("decimal(6,2)").alias("v"))
    assert df.agg(rounded_mean(F.col("v"), 2)).first()[0] == 80.01


def test_mean_skips_nan_made_null(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),)], "v double")
    typed = df.select(conform(F.col("v"), T.DoubleType(), T.DecimalType(14, 2)).alias("v"))
    row = typed.agg(F.avg("v").alias("m"), F.count("v").alias("n")).first()
    assert float(row["m"]) == 1.0 and row["n"] == 1


def test_student_t_p_values(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.228138851986, 10.0), (None, 3.0),
                                (float("inf"), 4.0)], "t double, df double")
    p = [r[0] for r in df.select(student_t_two_sided_p("t", "df")).collect()]
    assert abs(p[0] - 0.5) < 1e-12
    assert abs(p[1] - 0.05) < 1e-10
    assert p[2] is None and p[3] == 0.0


def test_display_formats(spark):
    df = spark.createDataFrame([(6.525, 0.000123456, 0.02), (-0.1295, 3.2e-120, 0.2)],
                               "x double, p double, q double")
    rows = df.select(fixed(F.col("x"), 2), fixed(F.col("x"), 3), scientific(F.col("p")),
                     significance_stars(F.col("q"), "table"),
                     significance_stars(F.col("p"), "strict")).collect()
    assert tuple(rows[0]) == ("6.53", "6.525", "1.23e-04", "Yes *", "Yes ***")
    assert tuple(rows[1]) == ("-0.13", "-0.130", "3.20e-120", "No", "Yes ***")
    assert not math.isnan(0.0)
