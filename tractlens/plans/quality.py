"""Data-quality checks: null profiles, key, foreign-key, not-null and type checks.

Parquet tables carry no constraints, so each constraint of the warehouse is
a query that returns its violations. Every check is an aggregate or an
anti-join; none collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractlens.functions.columns import (compose_fips, conform, normalized_columns, number_text,
                                         overflows, to_rate)
from tractlens.schemas import (FOREIGN_KEYS, LOAN_COLUMNS, LOAN_TYPES, NAME_LIMITS, NATURAL_KEYS,
                               PRIMARY_KEYS, REQUIRED_COLUMNS, TRACT_ATTRS)
from tractlens.sources.delinquency import rated_month_count, with_fips


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_text(cols: Sequence[str]) -> Column:
    """Key values as text joined by commas, null written as 'null'."""
    return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols])


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null count of every column and row count, one aggregate pass per table."""
    frames = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")] + [
            F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
        stack = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(df.columns))
        frames.append(df.agg(*aggs).selectExpr(
            f"'{name}' as table_name",
            f"stack({len(df.columns)}, {stack}) as (column_name, null_count)",
            "_rows as row_count"))
    return _union(frames)


def repeated_keys(keyed: Sequence[tuple[DataFrame, str, Sequence[str]]]) -> DataFrame:
    """Key values held by more than one row, for many (table, key) pairs.

    Keys are counted in their own types, combined map-side; only those found
    more than once are written as text. Null counts like any value.
    """
    return _union([
        df.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"),
                key_text(cols).alias("key_value"), "occurrences")
        for df, table, cols in keyed])


def _warehouse_keys(warehouse: Mapping[str, DataFrame]):
    keyed = []
    for table, df in warehouse.items():
        keyed.append((df, table, [PRIMARY_KEYS[table]]))
        if table in NATURAL_KEYS:
            keyed.append((df, table, NATURAL_KEYS[table]))
    return keyed


def key_uniqueness_violations(loaded: DataFrame, warehouse: Mapping[str, DataFrame]) -> DataFrame:
    keyed = [(loaded, "loan_file_load", ["enterprise", "record_num_sf_ctf"])]
    return repeated_keys(keyed + _warehouse_keys(warehouse))


def orphan_ids(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Non-null foreign ids without a parent row, for all relations in one anti-join."""
    refs = _union([warehouse[child].where(F.col(col).isNotNull()).select(
        F.lit(child).alias("child_table"), F.lit(col).alias("column_name"),
        F.lit(parent).alias("_parent"), F.col(col).cast("bigint").alias("id_value"))
        for child, col, parent, _ in FOREIGN_KEYS])
    parents = _union([warehouse[parent].select(F.lit(parent).alias("_parent"),
                                               F.col(pcol).cast("bigint").alias("id_value"))
                      for parent, pcol in sorted({(p, c) for _, _, p, c in FOREIGN_KEYS})])
    # Most rows share few ids: count them first, so that a frequent id is one row.
    counted = (refs.groupBy("child_table", "column_name", "_parent", "id_value")
               .agg(F.count(F.lit(1)).alias("orphan_rows")))
    return counted.join(parents, ["_parent", "id_value"], "left_anti")


def foreign_key_violations(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Non-null foreign ids without a parent row, with the number of child rows."""
    return orphan_ids(warehouse).select("child_table", "column_name", "id_value", "orphan_rows")


def null_required(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """(table, column, row id) for every null required column; a narrow scan per table."""
    frames = []
    for table, cols in REQUIRED_COLUMNS.items():
        pk = PRIMARY_KEYS[table]
        names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
        missing = F.filter(names, lambda x: x.isNotNull())
        frames.append(warehouse[table].where(F.size(missing) > 0).select(
            F.lit(table).alias("table_name"), F.explode(missing).alias("column_name"),
            F.coalesce(F.col(pk).cast("string"), F.lit("null")).alias("row_id")))
    return _union(frames)


def not_null_violations(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Rows whose required columns are null, grouped by the row's own id."""
    return (null_required(warehouse).groupBy("table_name", "column_name", "row_id")
            .agg(F.count(F.lit(1)).alias("rows")))


DECIMAL_LOAN_COLUMNS = [c for c, t in LOAN_TYPES.items() if t.typeName() == "decimal"]


def loan_overflows(raw: DataFrame, table: str) -> DataFrame:
    """Raw loan numbers too large for their declared decimal type."""
    names = normalized_columns(raw)
    fields = {f.name: f.dataType for f in raw.schema.fields}
    rec = F.col(f"`{names['record_num_sf_ctf']}`").cast("string")
    found = F.array_compact(F.array(*[
        F.when(overflows(F.col(f"`{names[c]}`"), fields[names[c]], LOAN_TYPES[c]), F.lit(c))
        for c in DECIMAL_LOAN_COLUMNS]))
    return raw.select(F.lit(table).alias("table_name"), F.explode(found).alias("column_name"),
                      rec.alias("record"), F.lit("overflow").alias("reason"))


def name_too_long(df: DataFrame, table: str, col: str, record: str) -> DataFrame:
    return (df.where(F.length(F.trim(F.col(col))) > NAME_LIMITS[col])
            .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                    F.col(record).cast("string").alias("record"),
                    F.lit("too_long").alias("reason")))


def type_conformance_violations(loans: Mapping[str, DataFrame], county_lookup: DataFrame,
                                metro_lookup: DataFrame) -> DataFrame:
    frames = [loan_overflows(df, name) for name, df in loans.items()]
    frames += [name_too_long(county_lookup, "county_lookup", "county_name", "county_geoid"),
               name_too_long(county_lookup, "county_lookup", "state_name", "county_geoid"),
               name_too_long(metro_lookup, "metro_lookup", "cbsa_metro_name", "cbsa_metro_code")]
    return _union(frames).distinct()


def record_key(raw: DataFrame) -> tuple[Column, Column]:
    """Enterprise and record number, found by header name and type as the loan load does."""
    names = normalized_columns(raw)
    return (F.col(f"`{names['enterprise']}`").cast("int"),
            F.col(f"`{names['record_num_sf_ctf']}`").cast("bigint"))


def repeated_records(raw_files: Sequence[DataFrame]) -> DataFrame:
    """Keys of records delivered more than once; null equals null. Only keys are shuffled."""
    keys = []
    for raw in raw_files:
        enterprise, record = record_key(raw)
        keys.append(raw.select(enterprise.alias("enterprise"), record.alias("record_num_sf_ctf")))
    return (_union(keys).groupBy("enterprise", "record_num_sf_ctf")
            .agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"))


def duplicate_records(raw_files: Sequence[DataFrame], state_fips: int,
                      cbsa_metro_code: int) -> DataFrame:
    """Records delivered more than once, with their copies' agreement and scope.

    Rows are compared whole: counted per (record, whole row), which merges
    identical copies map-side, and per record. Of large files, pass only the
    rows of repeated records (see ``rows_of_records``), as every row that
    differs travels whole. Null equals null and NaN equals NaN.
    """
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), raw_files)
    names = normalized_columns(rows)
    enterprise, record = record_key(rows)
    scoped = ((F.col(f"`{names['state_fips']}`") == state_fips)
              & (F.col(f"`{names['cbsa_metro_code']}`") == cbsa_metro_code))
    versions = (rows.groupBy(*[F.col(f"`{c}`") for c in rows.columns])
                .agg(F.count(F.lit(1)).alias("_copies"),
                     F.bool_and(F.coalesce(scoped, F.lit(False))).alias("_scoped")))
    return (versions.groupBy(enterprise.alias("enterprise"), record.alias("record_num_sf_ctf"))
            .agg(F.sum("_copies").alias("occurrences"),
                 (F.count(F.lit(1)) == 1).alias("identical"),
                 F.bool_and("_scoped").alias("in_scope"))
            .where(F.col("occurrences") > 1))


# Records are marked in this many words of 64 bits: at most 32 MB for each task, however many.
MARK_WORDS = 1 << 20


def rows_of_records(raw: DataFrame, records: DataFrame) -> DataFrame:
    """The raw rows of the given records, found by header name and type as the loan load does.

    ``records`` has ``enterprise`` and ``record_num_sf_ctf``; null equals null.
    Each record sets one bit, chosen by its hash, in a small table that goes to
    every task. Rows whose bit is not set are left out where they are read, so
    that few others are shuffled to be compared with the records themselves.
    """
    def place(enterprise: Column, record: Column) -> tuple[Column, Column]:
        number = F.xxhash64(enterprise, record)
        return F.pmod(number, F.lit(MARK_WORDS)), F.shiftrightunsigned(number, 58).cast("int")

    word, bit = place(F.col("enterprise"), F.col("record_num_sf_ctf"))
    marks = (records.select(word.alias("_word"),
                            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("_bit"))
             .groupBy("_word").agg(F.bit_or("_bit").alias("_bits")))
    wanted = records.select(F.col("enterprise").alias("_ent"),
                            F.col("record_num_sf_ctf").alias("_rec"))
    enterprise, record = record_key(raw)
    word, bit = place(enterprise, record)
    marked = raw.join(F.broadcast(marks), (word == F.col("_word"))
                      & (F.getbit("_bits", bit) == 1), "left_semi")
    return marked.join(wanted, enterprise.eqNullSafe(F.col("_ent"))
                       & record.eqNullSafe(F.col("_rec")), "left_semi")


def tract_attribute_conflicts(sets: DataFrame) -> DataFrame:
    """Tracts with two or more attribute combinations, and the one kept."""
    return (sets.where(F.col("combinations") >= 2)
            .select("state_fips", "county_fips", "tract_2020", *TRACT_ATTRS, "loans",
                    (F.col("choice") == 1).alias("kept")))


def county_coverage(loans: DataFrame, wide_30_89: DataFrame, wide_90_plus: DataFrame) -> DataFrame:
    """Counties of the loans and whether each delinquency series has their row."""
    counties = (loans.where(F.col("state_fips").isNotNull() & F.col("county_fips").isNotNull())
                .groupBy("state_fips", "county_fips").agg(F.count(F.lit(1)).alias("loans"))
                .withColumn("fips", compose_fips(F.col("state_fips"), F.col("county_fips"))))
    s30 = with_fips(wide_30_89).where(F.col("fips").isNotNull()).select("fips").distinct() \
        .withColumn("in_30_89", F.lit(True))
    s90 = (with_fips(wide_90_plus).where(F.col("fips").isNotNull())
           .groupBy("fips").agg(F.max(rated_month_count(wide_90_plus)).alias("_rated"))
           .withColumn("in_90_plus", F.lit(True)))
    return (counties.join(s30, "fips", "left").join(s90, "fips", "left")
            .select("state_fips", "county_fips", "loans",
                    F.coalesce("in_30_89", F.lit(False)).alias("in_30_89"),
                    F.coalesce("in_90_plus", F.lit(False)).alias("in_90_plus"),
                    F.coalesce("_rated", F.lit(0)).cast("bigint").alias("rated_months_90_plus")))


def scope_row_counts(loaded: DataFrame, state_fips: int, cbsa_metro_code: int,
                     columns_kept: int) -> DataFrame:
    in_state = F.col("state_fips") == state_fips
    scoped = in_state & (F.col("cbsa_metro_code") == cbsa_metro_code)
    return loaded.groupBy("enterprise").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(in_state).alias("rows_in_state"),
        F.count_if(scoped).alias("rows_in_scope"),
        F.count_distinct(F.when(scoped, F.col("record_num_sf_ctf"))).alias("loans_in_scope"),
    ).withColumn("columns_kept", F.lit(columns_kept))


def unmatched_lookups(resolved: DataFrame) -> DataFrame:
    ids = ["county_id", "tract_id", "borrower_id", "enterprise_id", "cbsa_id"]
    aggs = [F.count(F.lit(1)).alias("total")] + [
        F.count_if(F.col(c).isNull()).alias(c) for c in ids]
    stack = ", ".join(f"'{c}', {c}" for c in ids)
    return resolved.agg(*aggs).selectExpr(
        f"stack({len(ids)}, {stack}) as (id_name, unmatched)", "total")


def _violations(df: DataFrame, table: str, check: str, column: str, value: Column) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(check).alias("check"),
                     F.lit(column).alias("column_name"), value.alias("key_value"))


def _overflowing(raw: DataFrame, cols: Sequence[str]) -> Column:
    """Names of the columns whose raw number does not fit its declared decimal type."""
    fields = {f.name: f.dataType for f in raw.schema.fields}
    names = F.array(*[F.when(overflows(F.col(c), fields[c], LOAN_TYPES[c]), F.lit(c))
                      for c in cols])
    return F.filter(names, lambda x: x.isNotNull())


def validation_report(warehouse: Mapping[str, DataFrame], in_scope_raw: DataFrame,
                      delinquency_cells: DataFrame, county_keys: DataFrame) -> DataFrame:
    """Every violation of keys, foreign keys, required columns and declared types.

    ``in_scope_raw`` holds the in-scope loans with their untyped values and
    ``delinquency_cells`` the raw month cells of the delinquency fact; both
    tell a value made null by overflow from one that was missing. Each key
    takes one aggregate and all foreign keys share one anti-join; the other
    checks are narrow scans.
    """
    keyed = _warehouse_keys(warehouse)
    repeated = repeated_keys(keyed).select(
        "table_name",
        F.when(F.col("key_columns").contains(",")
               | ~F.col("key_columns").endswith("_id"), F.lit("natural_key"))
        .otherwise(F.lit("primary_key")).alias("check"),
        F.col("key_columns").alias("column_name"), "key_value")
    orphans = orphan_ids(warehouse).select(
        F.col("child_table").alias("table_name"), F.lit("foreign_key").alias("check"),
        "column_name", F.col("id_value").cast("string").alias("key_value"))
    nulls = null_required(warehouse).select(
        "table_name", F.lit("not_null").alias("check"), "column_name",
        F.col("row_id").alias("key_value"))
    frames = [repeated, orphans, nulls]
    # Names longer than their limits.
    for table, col in [("dim_state", "state_name"), ("dim_county", "county_name"),
                       ("dim_cbsa", "cbsa_metro_name")]:
        df = warehouse[table]
        frames.append(_violations(df.where(F.length(F.col(col)) > NAME_LIMITS[col]), table,
                                  "overflow", col, key_text([PRIMARY_KEYS[table]])))
    # Loan measures left null because the loaded number did not fit.
    raw = in_scope_raw
    loan_id = (F.col("enterprise").cast("long") * 1_000_000_000_000
               + F.col("record_num_sf_ctf").cast("long"))
    measures = ["income_annual", "ltv", "rate_orig", "upb_orig", "property_value"]
    bad_loans = (raw.select(loan_id.alias("loan_id"),
                            F.explode(_overflowing(raw, measures)).alias("column_name"))
                 .join(warehouse["fact_loans"].select("loan_id"), "loan_id", "left_semi"))
    frames.append(bad_loans.select(F.lit("fact_loans").alias("table_name"),
                                   F.lit("overflow").alias("check"), "column_name",
                                   F.col("loan_id").cast("string").alias("key_value")))
    # Tract attributes of the dimension left null by an overflowing loaded value.
    attrs = ["tract_minority_pct", "tract_income_med", "tract_income_ratio"]
    # Only loans with the attribute set that the dimension kept can tell.
    fields, types = {f.name: f.dataType for f in raw.schema.fields}, dict(LOAN_COLUMNS)
    same_set = F.xxhash64(*[F.coalesce(conform(F.col(a), fields[a], types[a]).cast("string"),
                                       F.lit("null")) for a in TRACT_ATTRS])
    bad_tracts = raw.select("state_fips", "county_fips", "tract_2020", same_set.alias("set"),
                            F.explode(_overflowing(raw, attrs)).alias("column_name"))
    tracts = warehouse["dim_tract"].join(
        county_keys.select("county_id", "state_fips", "county_fips"), "county_id")
    null_attrs = tracts.select(
        "tract_id", F.col("state_fips").cast("double").alias("state_fips"),
        F.col("county_fips").cast("double").alias("county_fips"),
        F.col("tract_2020").cast("double").alias("tract_2020"),
        F.xxhash64(*[F.coalesce(F.col(a).cast(types[a]).cast("string"), F.lit("null"))
                     for a in TRACT_ATTRS]).alias("set"),
        F.explode(F.filter(F.array(*[F.when(F.col(a).isNull(), F.lit(a)) for a in attrs]),
                           lambda x: x.isNotNull())).alias("column_name"))
    hit = null_attrs.join(
        bad_tracts.select(*[F.col(c).cast("double").alias(c)
                            for c in ("state_fips", "county_fips", "tract_2020")],
                          "set", "column_name"),
        ["state_fips", "county_fips", "tract_2020", "set", "column_name"], "left_semi")
    frames.append(hit.select(F.lit("dim_tract").alias("table_name"),
                             F.lit("overflow").alias("check"), "column_name",
                             F.col("tract_id").cast("string").alias("key_value")))
    # Delinquency rates left null because the cell's number did not fit.
    cell = number_text(F.col("cell")).try_cast("double")
    bad = delinquency_cells.where(cell.isNotNull() & ~F.isnan(cell)
                                  & to_rate(F.col("cell")).isNull())
    frames.append(_violations(bad, "fact_delinquency", "overflow", "delinquency_rate",
                              key_text(["delinquency_id"])))
    return _union(frames).distinct()


# Reference SQL of the scope audit (DuckDB dialect, raw tables as views).
SCOPE_ROW_COUNTS_SQL = """
WITH loaded AS (SELECT * FROM ent1_loans UNION ALL BY NAME SELECT * FROM ent2_loans)
SELECT enterprise, count(*)::BIGINT AS rows_read,
       count(*) FILTER (WHERE state_fips = 17)::BIGINT AS rows_in_state,
       count(*) FILTER (WHERE state_fips = 17 AND cbsa_metro_code = 16980)::BIGINT
         AS rows_in_scope,
       count(DISTINCT CASE WHEN state_fips = 17 AND cbsa_metro_code = 16980
                           THEN record_num_sf_ctf END)::BIGINT AS loans_in_scope,
       14 AS columns_kept
FROM loaded GROUP BY enterprise
"""

UNMATCHED_LOOKUPS_SQL = """
WITH loaded AS (SELECT * FROM ent1_loans UNION ALL BY NAME SELECT * FROM ent2_loans),
scoped AS (
  SELECT DISTINCT ON (enterprise, record_num_sf_ctf) *
  FROM loaded WHERE state_fips = 17 AND cbsa_metro_code = 16980
), counts AS (
  SELECT count(*) FILTER (WHERE county_fips IS NULL) AS no_county,
         count(*) FILTER (WHERE enterprise IS NULL OR enterprise NOT IN (1, 2)) AS no_enterprise,
         count(*) FILTER (WHERE cbsa_metro_code NOT IN (SELECT cbsa_metro_code FROM metro_lookup))
           AS no_cbsa,
         count(*) AS total
  FROM scoped
)
SELECT * FROM (
  SELECT 'county_id' AS id_name, no_county::BIGINT AS unmatched, total::BIGINT AS total FROM counts
  UNION ALL SELECT 'tract_id', no_county::BIGINT, total::BIGINT FROM counts
  UNION ALL SELECT 'borrower_id', 0::BIGINT, total::BIGINT FROM counts
  UNION ALL SELECT 'enterprise_id', no_enterprise::BIGINT, total::BIGINT FROM counts
  UNION ALL SELECT 'cbsa_id', no_cbsa::BIGINT, total::BIGINT FROM counts
)
"""

DUPLICATE_LOAN_RECORDS_SQL = """
WITH loaded AS (SELECT * FROM ent1_loans UNION ALL BY NAME SELECT * FROM ent2_loans)
SELECT enterprise::INTEGER AS enterprise, record_num_sf_ctf::BIGINT AS record_num_sf_ctf,
       count(*)::BIGINT AS occurrences, count(DISTINCT loaded) = 1 AS identical,
       bool_and(coalesce(state_fips = 17 AND cbsa_metro_code = 16980, false)) AS in_scope
FROM loaded GROUP BY enterprise, record_num_sf_ctf HAVING count(*) > 1
"""

TRACT_ATTRIBUTE_CONFLICTS_SQL = """
WITH loaded AS (SELECT * FROM ent1_loans UNION ALL BY NAME SELECT * FROM ent2_loans),
scoped AS (
  SELECT DISTINCT ON (enterprise, record_num_sf_ctf) *
  FROM loaded WHERE state_fips = 17 AND cbsa_metro_code = 16980
), sets AS (
  SELECT state_fips, county_fips, tract_2020, tract_minority_pct, tract_income_med,
         tract_income_ratio, area_concentrated_poverty, area_high_opp, count(*) AS loans
  FROM scoped WHERE county_fips IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER w AS choice,
         count(*) OVER (PARTITION BY state_fips, county_fips, tract_2020) AS combos
  FROM sets
  WINDOW w AS (PARTITION BY state_fips, county_fips, tract_2020
               ORDER BY loans DESC, tract_minority_pct ASC NULLS LAST,
                        tract_income_med ASC NULLS LAST, tract_income_ratio ASC NULLS LAST,
                        area_concentrated_poverty ASC NULLS LAST, area_high_opp ASC NULLS LAST)
)
SELECT state_fips, county_fips, tract_2020,
       CAST(tract_minority_pct AS DECIMAL(6,2)) AS tract_minority_pct,
       CAST(tract_income_med AS DECIMAL(14,2)) AS tract_income_med,
       CAST(tract_income_ratio AS DECIMAL(8,4)) AS tract_income_ratio,
       area_concentrated_poverty, area_high_opp, loans::BIGINT AS loans, choice = 1 AS kept
FROM ranked WHERE combos >= 2
"""

COUNTY_COVERAGE_SQL = """
WITH loaded AS (SELECT * FROM ent1_loans UNION ALL BY NAME SELECT * FROM ent2_loans),
scoped AS (
  SELECT DISTINCT ON (enterprise, record_num_sf_ctf) *
  FROM loaded WHERE state_fips = 17 AND cbsa_metro_code = 16980
), counties AS (
  SELECT state_fips, county_fips, count(*)::BIGINT AS loans,
         state_fips::BIGINT * 1000 + county_fips AS fips
  FROM scoped WHERE state_fips IS NOT NULL AND county_fips IS NOT NULL GROUP BY ALL
), s30 AS (
  SELECT DISTINCT TRY_CAST(regexp_replace(fips_code, '[''\\s]', '', 'g') AS BIGINT) AS fips
  FROM delinq_30_89_wide
), cells90 AS (
  UNPIVOT (SELECT fips_code, COLUMNS('^m[0-9]{4}_(0[1-9]|1[0-2])$') FROM delinq_90_plus_wide)
  ON COLUMNS(* EXCLUDE (fips_code)) INTO NAME month VALUE cell
), s90 AS (
  SELECT TRY_CAST(regexp_replace(fips_code, '[''\\s]', '', 'g') AS BIGINT) AS fips,
         count(*) FILTER (WHERE TRY_CAST(trim(cell) AS DOUBLE) IS NOT NULL
                          AND NOT isnan(TRY_CAST(trim(cell) AS DOUBLE))) AS rated
  FROM cells90 GROUP BY 1
), present90 AS (
  SELECT DISTINCT TRY_CAST(regexp_replace(fips_code, '[''\\s]', '', 'g') AS BIGINT) AS fips
  FROM delinq_90_plus_wide
)
SELECT c.state_fips, c.county_fips, c.loans,
       c.fips IN (SELECT fips FROM s30 WHERE fips IS NOT NULL) AS in_30_89,
       c.fips IN (SELECT fips FROM present90 WHERE fips IS NOT NULL) AS in_90_plus,
       coalesce((SELECT max(rated) FROM s90 WHERE s90.fips = c.fips), 0)::BIGINT
         AS rated_months_90_plus
FROM counties c
"""
