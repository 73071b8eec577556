"""Values that rounding, nulls or empty inputs could spoil."""

import math
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tractlens import jobs
from tractlens.functions.columns import conform, scientific, thousands
from tractlens.functions.stats import student_t_two_sided_p
from tractlens.streaming import ingest
from tractlens.workload import Scope


def test_p_values_hold_with_many_degrees_of_freedom(spark):
    for t, df in ((1.0, 1e10), (0.01, 1e10), (3.0, 1e8), (6.0, 1e10)):
        # Normal tail plus the first term of its expansion in 1 / df.
        density = math.exp(-t * t / 2) / math.sqrt(2 * math.pi)
        want = math.erfc(t / math.sqrt(2)) + density * (t ** 3 + t) / (2 * df)
        got = spark.range(1).select(student_t_two_sided_p(f"{t}D", f"{df}D")).first()[0]
        assert abs(got - want) < 1e-12
    # The two ways of computing it agree where they meet.
    for t in (0.5, 1.8, 3.0, 6.0):
        low, high = spark.range(1).select(student_t_two_sided_p(f"{t}D", "30000D"),
                                          student_t_two_sided_p(f"{t}D", "30000.0001D")).first()
        assert abs(low - high) < 1e-12


def test_text_numbers_keep_their_digits_and_nulls_stay_null(spark):
    rows = spark.createDataFrame([("12345678901234567",), (" 17.0 ",), ("NaN",), ("x",), (None,)],
                                 "v string")
    got = [r[0] for r in rows.select(conform(F.col("v"), T.StringType(), T.LongType())).collect()]
    assert got == [12345678901234567, 17, None, None, None]
    numbers = spark.createDataFrame([(-1234567.891,), (None,)], "v double")
    assert [tuple(r) for r in numbers.select(scientific(F.col("v")), thousands(F.col("v"), 2, "$"))
            .collect()] == [("-1.23e+06", "-$1,234,567.89"), (None, None)]


def test_scope_without_loans_gives_empty_tables(spark, sf001):
    assert jobs.loan_scope_extract(spark, sf001, Scope(99, 1)).isEmpty()


def test_stream_reads_all_files_in_one_batch(spark, sf001):
    source, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    spark.read.parquet(f"{sf001}/ent1_loans.parquet").repartition(6).write.parquet(f"{source}/loans")
    ingest.loan_scope_ingest(spark, {"loans": f"{source}/loans"}, out, 17, 16980)
    batches = [f for f in os.listdir(f"{out}/checkpoints/loans/commits") if f.isdigit()]
    assert batches == ["0"]
