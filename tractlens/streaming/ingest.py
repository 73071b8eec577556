"""Streaming ingest of loan files and delinquency series.

Each job reads its inputs as file streams, applies exactly the batch logic
(typing, scope, unpivot), and records its progress in a checkpoint folder,
so a stopped and restarted job neither loses nor repeats rows. Repeated
records are dropped with streaming deduplication on the loan key, whose
state lives in the checkpoint and therefore spans batches and restarts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.plans.warehouse import delinquency_long
from tractlens.schemas import EXTRACT_COLUMNS
from tractlens.sources import store
from tractlens.sources.loans import in_scope, type_loans
from tractlens.session import new_run_id


# Version of the streaming logic; a change of output rules starts new state
# instead of resuming from checkpoints written under the old rules.
LOGIC_VERSION = 4


def stream_root(base: str, job: str, inputs: Sequence[str]) -> str:
    """Folder of one job's sinks and checkpoints, fixed for a given set of inputs.

    Restarts of the same job on the same inputs resume from this folder.
    """
    key = "\n".join([f"v{LOGIC_VERSION}", *inputs])
    digest = hashlib.sha1(key.encode()).hexdigest()[:16]
    return f"{base.rstrip('/')}/streams/{job}/{digest}"


def file_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file stream with the schema of the files already present.

    A table stored as a folder is watched as a whole; a table stored as one
    file is watched through its folder, restricted to that file name. A batch
    takes every file that has arrived unless ``files_per_batch`` limits it.
    """
    static = spark.read.parquet(path)
    reader = spark.readStream.schema(static.schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = static.inputFiles()
    clean = path.rstrip("/")
    if len(files) == 1 and files[0].rstrip("/").endswith(clean.split("://")[-1]):
        parent, name = clean.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def loan_scope_ingest(spark: SparkSession, files: Mapping[str, str], root: str,
                      state_fips: int, cbsa_metro_code: int) -> DataFrame:
    """Keep one in-scope loan table per input file current; returns both tables.

    ``files`` maps a sink name (one per enterprise) to its input path.
    """
    for name, path in files.items():
        scoped = in_scope(type_loans(file_stream(spark, path)), state_fips, cbsa_metro_code)
        deduped = scoped.dropDuplicates(["enterprise", "record_num_sf_ctf"])
        query = (deduped.select(*EXTRACT_COLUMNS).writeStream.format("parquet")
                 .option("checkpointLocation", f"{root}/checkpoints/{name}")
                 .trigger(availableNow=True).start(f"{root}/tables/{name}"))
        _run(query)
    frames = [spark.read.parquet(f"{root}/tables/{name}") for name in files]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def county_loan_counts(spark: SparkSession, paths: Sequence[str], root: str) -> DataFrame:
    """Running loans, rated loans and mean rate per county over the loan streams.

    The complete result of each micro-batch is stored as a committed version;
    the newest committed version is the current answer.
    """
    streams = [type_loans(file_stream(spark, p)) for p in paths]
    loans = streams[0]
    for s in streams[1:]:
        loans = loans.unionByName(s)
    counts = (loans.dropDuplicates(["enterprise", "record_num_sf_ctf"])
              .where(F.col("state_fips").isNotNull() & F.col("county_fips").isNotNull())
              .groupBy("state_fips", "county_fips")
              .agg(F.count(F.lit(1)).alias("loans"), F.count("rate_orig").alias("rated_loans"),
                   F.sum(F.col("rate_orig").cast("decimal(30,3)")).alias("rate_sum")))
    out_root = f"{root}/versions"

    def publish(batch: DataFrame, batch_id: int) -> None:
        result = batch.select(
            "state_fips", "county_fips", "loans", "rated_loans",
            F.try_divide(F.col("rate_sum").cast("double"), F.col("rated_loans"))
            .alias("avg_rate"))
        store.write_tables(batch.sparkSession, out_root, {"county_loan_counts": result},
                           run_id=f"{batch_id:012d}-{new_run_id()}")

    query = (counts.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    _run(query)
    return store.read_tables(spark, out_root, ["county_loan_counts"])["county_loan_counts"]


def delinquency_unpivot(spark: SparkSession, series: Mapping[str, str], counties: DataFrame,
                        root: str) -> DataFrame:
    """Long delinquency facts from wide rows arriving as streams.

    ``series`` maps the delinquency type ('30_89', '90_plus') to its input
    path; ``counties`` is the fixed county dimension with its 5-digit codes.
    """
    for kind, path in series.items():
        long = delinquency_long(file_stream(spark, path), counties, kind)
        query = (long.dropDuplicates(["delinquency_id"]).writeStream.format("parquet")
                 .option("checkpointLocation", f"{root}/checkpoints/{kind}")
                 .trigger(availableNow=True).start(f"{root}/tables/{kind}"))
        _run(query)
    frames = [spark.read.parquet(f"{root}/tables/{kind}") for kind in series]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out
