"""The tables of a warehouse once a new loan release is added to it.

Stored dimension rows keep their ids and values. Keys that only the release
has are numbered on from the highest stored id, in the order in which a full
build numbers them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlens.functions.columns import compose_fips
from tractlens.plans import warehouse
from tractlens.schemas import PROFILE_ATTRS
from tractlens.session import materialize
from tractlens.workload import Workload


def extended(stored: DataFrame, found: DataFrame, id_name: str, key: Sequence[str]) -> DataFrame:
    """The stored dimension and the rows of ``found`` whose key it lacks, with new ids.

    ``found`` is numbered from 1 in its own order; null keys match each other.
    """
    same = [F.col(f"found.{c}").eqNullSafe(F.col(f"stored.{c}")) for c in key]
    new = found.alias("found").join(stored.alias("stored"), same, "left_anti")
    highest = F.coalesce(stored.agg(F.max(id_name)).scalar(), F.lit(0))
    new = warehouse.number_rows(new.withColumnRenamed(id_name, "place"), ["place"], id_name)
    new = new.withColumn(id_name, (F.col(id_name) + highest).cast("int"))
    return materialize(stored.unionByName(new.select(*stored.columns)))


class ReleaseTables:
    """Dimensions of a stored warehouse extended by a release, and the release's loans.

    ``release`` is a workload whose loan files are the new ones.
    """

    def __init__(self, release: Workload, stored: Mapping[str, DataFrame]):
        self.release = release
        self.stored = stored

    @cached_property
    def dim_state(self) -> DataFrame:
        return extended(self.stored["dim_state"], self.release.dim_state, "state_id",
                        ["state_fips"])

    @cached_property
    def dim_cbsa(self) -> DataFrame:
        return extended(self.stored["dim_cbsa"], self.release.dim_cbsa, "cbsa_id",
                        ["cbsa_metro_code"])

    @cached_property
    def dim_county(self) -> DataFrame:
        found = warehouse.county_keys(self.release.area_codes, self.dim_state,
                                      self.release.county_lookup)
        return extended(self.stored["dim_county"], warehouse.dim_county(found), "county_id",
                        ["state_id", "county_fips"])

    @cached_property
    def county_keys(self) -> DataFrame:
        """The counties with their codes. A state without a name is not in the state
        dimension; it is the one of the warehouse's scope."""
        state = F.coalesce("state_fips", F.lit(self.release.scope.state_fips))
        return (self.dim_county.join(self.dim_state.select("state_id", "state_fips"), "state_id",
                                     "left").withColumn("state_fips", state)
                .withColumn("county_geoid", compose_fips(F.col("state_fips"), F.col("county_fips"))))

    @cached_property
    def dim_tract(self) -> DataFrame:
        found = warehouse.dim_tract(warehouse.tract_keys(self.release.in_scope, self.county_keys))
        return extended(self.stored["dim_tract"], found, "tract_id", ["county_id", "tract_2020"])

    @cached_property
    def dim_borrower(self) -> DataFrame:
        return extended(self.stored["dim_borrower"], self.release.dim_borrower, "borrower_id",
                        PROFILE_ATTRS)

    def dimensions(self) -> dict[str, DataFrame]:
        return {"dim_state": self.dim_state, "dim_cbsa": self.dim_cbsa,
                "dim_enterprise": self.stored["dim_enterprise"], "dim_county": self.dim_county,
                "dim_tract": self.dim_tract, "dim_borrower": self.dim_borrower}

    @cached_property
    def resolved(self) -> DataFrame:
        """The release's loans with their ids in the extended dimensions."""
        tracts = self.dim_tract.join(self.county_keys.select("county_id", "state_fips",
                                                             "county_fips"), "county_id")
        return warehouse.resolved_loans(self.release.in_scope, self.stored["dim_enterprise"],
                                        self.dim_borrower, self.county_keys, tracts, self.dim_cbsa)

    @cached_property
    def fact_loans(self) -> DataFrame:
        return warehouse.fact_loans(self.resolved)
