"""A versioned, commit-marked store for sets of tables.

Each run writes its tables below ``<root>/runs/<run id>/<table>``; only after
every table is written does it add ``<root>/commits/<run id>``. Readers take
the newest committed run, so a stopped run's partial files are never read,
a rerun replaces the visible tables as a whole, and nothing is deleted.

A run can also take over tables of earlier runs, or add rows to them: its
commit lists the runs whose files make up such a table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.session import new_run_id


def run_path(root: str, run_id: str, table: str | None = None) -> str:
    base = f"{root.rstrip('/')}/runs/{run_id}"
    return base if table is None else f"{base}/{table}"


def write_tables(spark: SparkSession, root: str, tables: Mapping[str, DataFrame],
                 run_id: str | None = None, partition_by: Mapping[str, list[str]] | None = None,
                 parts: Mapping[str, list[str]] | None = None) -> str:
    """Write every table of one run, then commit the run. Returns the run id.

    ``parts`` names, for each table that is more than what this run writes, the
    runs whose files it consists of, this one included if it adds any.
    """
    run_id = run_id or new_run_id()
    for name, df in tables.items():
        writer = df.write.mode("errorifexists")
        cols = (partition_by or {}).get(name)
        if cols:
            writer = writer.partitionBy(*cols)
        writer.parquet(run_path(root, run_id, name))
    commit(spark, root, run_id, list(tables), dict(parts or {}))
    return run_id


COMMIT_SCHEMA = "run_id string, tables string, parts map<string,array<string>>"


def commit(spark: SparkSession, root: str, run_id: str, tables: list[str],
           parts: dict[str, list[str]] | None = None) -> None:
    marker = spark.createDataFrame([(run_id, ",".join(tables), parts or {})], COMMIT_SCHEMA)
    marker.coalesce(1).write.mode("errorifexists").json(f"{root.rstrip('/')}/commits/{run_id}")


def latest_run(spark: SparkSession, root: str) -> str | None:
    """The newest committed run id, or None when nothing was committed."""
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).json(
            f"{root.rstrip('/')}/commits/*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = commits.agg(F.max("run_id").alias("run_id")).first()
    return row["run_id"] if row else None


def table_parts(spark: SparkSession, root: str, run_id: str) -> dict[str, list[str]]:
    """The runs that each table of a run consists of, for tables with files of other runs."""
    marker = spark.read.schema(COMMIT_SCHEMA).json(f"{root.rstrip('/')}/commits/{run_id}").first()
    return marker["parts"] or {}


def read_tables(spark: SparkSession, root: str, names: list[str],
                run_id: str | None = None,
                like: Mapping[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Tables of the given (default: newest committed) run.

    ``like`` gives the tables' schemas. An empty table stored by partition has
    no file to read its schema from.
    """
    run_id = run_id or latest_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"no committed tables under {root}")
    readers = {n: spark.read.schema(like[n].schema) if like else spark.read for n in names}
    parts = table_parts(spark, root, run_id)
    return {n: reader.parquet(*(run_path(root, run, n) for run in parts.get(n, [run_id])))
            for n, reader in readers.items()}
