"""The loan workload as one lazily built graph of DataFrames.

``Workload`` holds the raw inputs and the geographic scope and exposes every
intermediate table (typed loans, in-scope loans, dimensions, facts, marts) as
a cached property. Nothing runs until a result is written or collected; jobs
that use several intermediates share the same plan nodes, so Spark reads each
input once per job and reuses shuffles where plans coincide.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.plans import marts, warehouse
from tractlens.schemas import EXTRACT_COLUMNS, WAREHOUSE_TABLES
from tractlens.session import materialize
from tractlens.sources import loans as loan_source
from tractlens.sources.tables import RawTables, read_table


@dataclass(frozen=True)
class Scope:
    """Geographic scope of the warehouse: one state and one metro area.

    With ``other_metros`` it is the rest of the state: every other metro code.
    """

    state_fips: int = 17
    cbsa_metro_code: int = 16980
    other_metros: bool = False

    def holds(self, state: Column, metro: Column) -> Column:
        """Whether codes are in scope; a null in either is not."""
        inside = metro != self.cbsa_metro_code if self.other_metros else metro == self.cbsa_metro_code
        return (state == self.state_fips) & inside


class WarehouseTables(Mapping):
    """The warehouse tables by name; each is built when it is first asked for."""

    def __init__(self, workload: Workload):
        self._workload = workload

    def __getitem__(self, name: str) -> DataFrame:
        if name not in WAREHOUSE_TABLES:
            raise KeyError(name)
        return getattr(self._workload, name)

    def __iter__(self) -> Iterator[str]:
        return iter(WAREHOUSE_TABLES)

    def __len__(self) -> int:
        return len(WAREHOUSE_TABLES)


class Workload:
    def __init__(self, spark: SparkSession, tables: RawTables, scope: Scope = Scope()):
        self.spark = spark
        self.tables = tables
        self.scope = scope

    # Raw inputs -----------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables.path(name))

    @cached_property
    def county_lookup(self) -> DataFrame:
        return self.raw("county_lookup")

    @cached_property
    def metro_lookup(self) -> DataFrame:
        return self.raw("metro_lookup")

    # Loans ------------------------------------------------------------------
    @cached_property
    def loaded(self) -> DataFrame:
        """Both loan files typed, one row per delivered row."""
        return loan_source.load_loans(self.spark, self.tables.loan_paths())

    @cached_property
    def national(self) -> DataFrame:
        """All loaded loans, one row per (enterprise, record number)."""
        return loan_source.one_per_record(self.loaded)

    @cached_property
    def in_scope(self) -> DataFrame:
        """In-scope loans with all 24 loaded columns, one row per loan."""
        scoped = self.loaded.where(self.scope.holds(F.col("state_fips"), F.col("cbsa_metro_code")))
        # Every dimension, fact and mart derives from these rows: write them
        # once so the national files are scanned a single time per job.
        return materialize(loan_source.one_per_record(scoped))

    @cached_property
    def area_codes(self) -> DataFrame:
        """Distinct state, county and metro codes of the in-scope loans.

        Repeated deliveries add no code, so this reads three columns and
        needs no dedupe.
        """
        scoped = self.loaded.where(self.scope.holds(F.col("state_fips"), F.col("cbsa_metro_code")))
        return materialize(scoped.select("state_fips", "county_fips", "cbsa_metro_code").distinct())

    @cached_property
    def extract(self) -> DataFrame:
        return self.in_scope.select(*EXTRACT_COLUMNS)

    # Dimensions ---------------------------------------------------------------
    # Dimensions are small and read by many later steps (every fact, mart and
    # check); each is computed once and checkpointed, so its distinct and
    # numbering window run a single time per job.
    @cached_property
    def dim_state(self) -> DataFrame:
        return materialize(warehouse.dim_state(self.area_codes, self.county_lookup))

    @cached_property
    def dim_cbsa(self) -> DataFrame:
        return materialize(warehouse.dim_cbsa(self.area_codes, self.metro_lookup))

    @cached_property
    def dim_enterprise(self) -> DataFrame:
        return warehouse.dim_enterprise(self.spark)

    @cached_property
    def county_keys(self) -> DataFrame:
        return materialize(warehouse.county_keys(self.area_codes, self.dim_state,
                                                 self.county_lookup))

    @cached_property
    def dim_county(self) -> DataFrame:
        return warehouse.dim_county(self.county_keys)

    @cached_property
    def tract_keys(self) -> DataFrame:
        return materialize(warehouse.tract_keys(self.in_scope, self.county_keys))

    @cached_property
    def dim_tract(self) -> DataFrame:
        return warehouse.dim_tract(self.tract_keys)

    @cached_property
    def dim_borrower(self) -> DataFrame:
        return materialize(warehouse.dim_borrower(self.in_scope))

    # Facts ----------------------------------------------------------------------
    @cached_property
    def resolved(self) -> DataFrame:
        return warehouse.resolved_loans(self.in_scope, self.dim_enterprise, self.dim_borrower,
                                        self.county_keys, self.tract_keys, self.dim_cbsa)

    @cached_property
    def fact_loans(self) -> DataFrame:
        return warehouse.fact_loans(self.resolved)

    @cached_property
    def fact_delinquency(self) -> DataFrame:
        return warehouse.fact_delinquency(self.raw("delinq_30_89_wide"),
                                          self.raw("delinq_90_plus_wide"), self.county_keys)

    def delinquency_cells(self) -> DataFrame:
        """Raw month cells behind the delinquency fact, both series."""
        return warehouse.delinquency_cells(
            self.raw("delinq_30_89_wide"), self.county_keys, "30_89").unionByName(
            warehouse.delinquency_cells(self.raw("delinq_90_plus_wide"), self.county_keys,
                                        "90_plus"))

    def raw_loan_files(self) -> dict[str, DataFrame]:
        return {name: self.raw(name) for name in ("ent1_loans", "ent2_loans")
                if self.tables.path(name)}

    def in_scope_raw(self) -> DataFrame:
        """In-scope rows of both loan files with their values as delivered.

        Columns are renamed to their trimmed, lower-case names; the scope
        codes are compared as numbers, as in the typed load.
        """
        frames = []
        for df in self.raw_loan_files().values():
            names = loan_source.normalized_columns(df)
            renamed = df.select(*[F.col(f"`{src}`").alias(norm) for norm, src in names.items()])
            frames.append(renamed.where(self.scope.holds(
                F.col("state_fips").cast("double"), F.col("cbsa_metro_code").cast("double"))))
        out = frames[0]
        for df in frames[1:]:
            out = out.unionByName(df, allowMissingColumns=True)
        return out

    def warehouse_tables(self) -> Mapping[str, DataFrame]:
        return WarehouseTables(self)

    # Marts --------------------------------------------------------------------------
    @cached_property
    def loan_mart(self) -> DataFrame:
        return marts.loan_mart(self.extract, self.tract_keys, self.county_lookup)

    @cached_property
    def delinquency_mart(self) -> DataFrame:
        return marts.delinquency_mart(self.fact_delinquency, self.dim_county)

    def model_rows(self) -> DataFrame:
        return marts.model_rows(self.loan_mart)

    @cached_property
    def originations(self) -> DataFrame:
        return loan_source.originations(self.raw("loan_originations"))

    def national_doubles(self) -> DataFrame:
        """National loans with decimal measures as doubles."""
        return marts.as_doubles(self.national)
