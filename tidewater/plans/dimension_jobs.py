"""Named jobs over a folder of source tables: digests, change views, merges and
table operations on the insurance (Type 1) and person (Type 2) dimensions.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame.  Jobs that write
tables use a private :class:`~tidewater.sources.tables.Warehouse` in the session's
scratch folder unless one is passed in, and return what they read back from it.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import changes
from tidewater.operators.columns import align, stored_layout, with_audit_columns, with_digests
from tidewater.plans.inputs import (
    PERSON_COLUMNS,
    PERSON_KEYS,
    PERSON_PARTITIONS,
    POLICY_COLUMNS,
    POLICY_KEYS,
    POLICY_PARTITIONS,
    date_in_name_col,
    file_rows,
    table,
)
from tidewater.plans.loads import load_file
from tidewater.session import new_scratch_dir
from tidewater.sources.tables import Warehouse

log = logging.getLogger(__name__)

POLICY_TRACKED = [c for c in POLICY_COLUMNS if c not in POLICY_KEYS]
PERSON_TRACKED = [c for c in PERSON_COLUMNS if c not in PERSON_KEYS]
PERSON_LAYOUT = stored_layout(PERSON_COLUMNS, PERSON_PARTITIONS, 2)
POLICY_LAYOUT = stored_layout(POLICY_COLUMNS, POLICY_PARTITIONS, 1)

FIRST_PERSON_FILE = "personal_2024-01-01.csv"
SECOND_PERSON_FILE = "personal_2024-02-01.csv"
FIRST_POLICY_FILE = "insurance_2024-01-01.csv"
SECOND_POLICY_FILE = "insurance_2024-02-01.csv"
JUNE_POLICY_FILE = "insurance_2024-06-01.csv"
POLICY_DELTAS = ["insurance_delta_2024-06-15.csv", "insurance_delta_2024-07-15.csv"]
FIRST_PERSON_DATE = _dt.date(2024, 1, 1)


def _warehouse(spark: SparkSession, warehouse: Warehouse | None, label: str) -> Warehouse:
    return warehouse if warehouse is not None else Warehouse.scratch(spark, label)


# -- digests and layouts -----------------------------------------------------

def policy_key_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``primarykey`` for every insurance file row."""
    rows = table(spark, tables_dir, "policy_rows")
    return with_digests(rows, POLICY_KEYS, POLICY_TRACKED).select("row_id", "policyID", "primarykey")


def policy_record_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``recordhash`` (every non-key column in file order) for every insurance row."""
    rows = table(spark, tables_dir, "policy_rows")
    return with_digests(rows, POLICY_KEYS, POLICY_TRACKED).select("row_id", "recordhash")


def person_audit_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every person file row stamped as an open version from its file's date."""
    rows = table(spark, tables_dir, "person_rows")
    return with_audit_columns(rows, date_in_name_col()).select(
        "row_id", "activeflag", "start_date", "end_date")


def person_align_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every person file row in the stored Type 2 layout (row_id first)."""
    rows = table(spark, tables_dir, "person_rows")
    out = with_audit_columns(with_digests(rows, PERSON_KEYS, PERSON_TRACKED), date_in_name_col())
    return align(out, ["row_id"] + PERSON_LAYOUT)


# -- Type 1 change views -----------------------------------------------------

def _policy_file(spark, tables_dir, name):
    return file_rows(spark, tables_dir, "policy_rows", name, POLICY_COLUMNS, with_row_id=True)


def policy_changed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the February insurance snapshot that are new or modified."""
    target = _policy_file(spark, tables_dir, FIRST_POLICY_FILE)
    source = _policy_file(spark, tables_dir, SECOND_POLICY_FILE)
    out = changes.changed_rows(source, target, POLICY_KEYS, POLICY_TRACKED)
    return with_digests(out, POLICY_KEYS, POLICY_TRACKED)


def policy_unchanged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored (January) rows that the February snapshot repeats exactly."""
    target = _policy_file(spark, tables_dir, FIRST_POLICY_FILE)
    source = _policy_file(spark, tables_dir, SECOND_POLICY_FILE)
    out = changes.unchanged_rows(source, target, POLICY_KEYS, POLICY_TRACKED)
    return with_digests(out, POLICY_KEYS, POLICY_TRACKED)


# -- Type 2 change views -----------------------------------------------------

def _person_pairs(spark, tables_dir):
    target = table(spark, tables_dir, "person_history")
    source = file_rows(spark, tables_dir, "person_rows", FIRST_PERSON_FILE, PERSON_COLUMNS, with_row_id=True)
    return changes.pair_open_versions(target, source, PERSON_KEYS, PERSON_TRACKED)


def person_classify_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each open stored version paired with the January file rows of its id, labelled
    INSERT, UPSERT or NOACTION; closed versions as NOACTION."""
    pairs = _person_pairs(spark, tables_dir)
    return pairs.select(
        F.coalesce(F.col("_t.id"), F.col("_s.id")).alias("id"),
        F.col("_t.start_date").alias("target_start_date"),
        F.col("_t.end_date").alias("target_end_date"),
        F.col("_s.row_id").alias("source_row_id"),
        "action",
    )


def person_carried_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored versions a merge of the January file keeps unchanged."""
    return changes.carried_versions(_person_pairs(spark, tables_dir)).select(*PERSON_LAYOUT)


def person_inserted_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First open versions for January file rows whose id has no open version."""
    pairs = _person_pairs(spark, tables_dir)
    return changes.inserted_versions(pairs, PERSON_KEYS, PERSON_TRACKED, FIRST_PERSON_DATE, PERSON_LAYOUT)


def person_new_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successor versions for January file rows that differ from their open version."""
    pairs = _person_pairs(spark, tables_dir)
    return changes.successor_versions(pairs, PERSON_KEYS, PERSON_TRACKED, FIRST_PERSON_DATE, PERSON_LAYOUT)


def person_expired_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open versions the January file supersedes, closed on 2023-12-31."""
    pairs = _person_pairs(spark, tables_dir)
    return changes.expired_versions(pairs, FIRST_PERSON_DATE).select(*PERSON_LAYOUT)


# -- merges ------------------------------------------------------------------

def insurance_snapshot_merge(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Type 1 table from the January insurance snapshot, then replaced by the
    February snapshot; returns the stored table."""
    wh = _warehouse(spark, warehouse, "scd1-merge")
    for name in (FIRST_POLICY_FILE, SECOND_POLICY_FILE):
        src = file_rows(spark, tables_dir, "policy_rows", name, POLICY_COLUMNS)
        load_file(wh, "sales", "insurance", src, 1, POLICY_KEYS, POLICY_PARTITIONS,
                  on_quarantine=_quarantine_to(wh, name))
    return wh.read("sales", "insurance")


def _quarantine_to(wh: Warehouse, file_name: str):
    """Set rows of ambiguous keys aside in table quality.quarantined_rows."""
    def write(rows: DataFrame) -> None:
        out = rows.select(F.lit(file_name).alias("file_name"), "reason",
                          F.to_json(F.struct(*[c for c in rows.columns if c != "reason"])).alias("row_values"))
        wh.create("quality", "quarantined_rows", out.schema)
        wh.append("quality", "quarantined_rows", out)
    return write


def insurance_delta_upserts(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """June snapshot, then the two delta files applied as upserts that keep the
    policies they do not mention."""
    wh = _warehouse(spark, warehouse, "scd1-keep")
    src = file_rows(spark, tables_dir, "policy_rows", JUNE_POLICY_FILE, POLICY_COLUMNS)
    load_file(wh, "sales", "insurance", src, 1, POLICY_KEYS, POLICY_PARTITIONS)
    for name in POLICY_DELTAS:
        src = file_rows(spark, tables_dir, "policy_rows", name, POLICY_COLUMNS)
        load_file(wh, "sales", "insurance", src, 1, POLICY_KEYS, POLICY_PARTITIONS, missing="keep")
    return wh.read("sales", "insurance")


def person_initial_load(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """First Type 2 load of the January person file into a new table partitioned
    by activeflag and gender."""
    wh = _warehouse(spark, warehouse, "scd2-initial")
    src = file_rows(spark, tables_dir, "person_rows", FIRST_PERSON_FILE, PERSON_COLUMNS)
    load_file(wh, "crm", "personal", src, 2, PERSON_KEYS, PERSON_PARTITIONS, load_date=FIRST_PERSON_DATE)
    return wh.read("crm", "personal")


def store_person_history(spark: SparkSession, tables_dir: str, wh: Warehouse) -> None:
    """Publish the stored person history as table crm.personal."""
    history = table(spark, tables_dir, "person_history")
    wh.create("crm", "personal", history.select(*PERSON_LAYOUT).schema, PERSON_PARTITIONS,
              properties={"tidewater.tracked_columns": ",".join(PERSON_TRACKED)})
    wh.replace("crm", "personal", history)


def person_history_merge(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Merge the January person file into the stored history on 2024-01-01."""
    wh = _warehouse(spark, warehouse, "scd2-merge")
    store_person_history(spark, tables_dir, wh)
    src = file_rows(spark, tables_dir, "person_rows", FIRST_PERSON_FILE, PERSON_COLUMNS)
    load_file(wh, "crm", "personal", src, 2, PERSON_KEYS, PERSON_PARTITIONS, load_date=FIRST_PERSON_DATE)
    return wh.read("crm", "personal")


# -- table operations --------------------------------------------------------

def person_table_scan(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The stored person table as the target of the next load.  The log says whether it
    was there; a missing table is created from the stored history first."""
    wh = _warehouse(spark, warehouse, "table-scan")
    exists = wh.exists("crm", "personal")
    log.warning("table crm.personal %s", "exists" if exists else "does not exist; the next load is a first load")
    if not exists:
        store_person_history(spark, tables_dir, wh)
    return wh.read("crm", "personal")


def create_insurance_table(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Create sales.insurance (empty, partitioned by county) shaped like a digested
    insurance file; returns its stored columns."""
    wh = _warehouse(spark, warehouse, "create-managed")
    rows = file_rows(spark, tables_dir, "policy_rows", FIRST_POLICY_FILE, POLICY_COLUMNS)
    shaped = with_digests(rows, POLICY_KEYS, POLICY_TRACKED).select(*POLICY_LAYOUT)
    wh.create("sales", "insurance", shaped.schema, POLICY_PARTITIONS)
    return wh.describe("sales", "insurance")


def create_person_external_table(spark: SparkSession, tables_dir: str, location: str | None = None,
                                 warehouse: Warehouse | None = None) -> DataFrame:
    """Create crm.personal as an external table at ``location``; files already
    there (partitioned by activeflag, gender) become its rows."""
    wh = _warehouse(spark, warehouse, "create-external")
    if location is None:
        location = new_scratch_dir(spark, "personal-external")
        history = table(spark, tables_dir, "person_history").select(*PERSON_LAYOUT)
        history.write.partitionBy(*PERSON_PARTITIONS).parquet(location)
    wh.create("crm", "personal", table(spark, tables_dir, "person_history").select(*PERSON_LAYOUT).schema,
              PERSON_PARTITIONS, location=location)
    return wh.describe("crm", "personal")


def insurance_append(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The June snapshot rows, then the June delta rows appended without merging."""
    wh = _warehouse(spark, warehouse, "append")
    june = with_digests(_policy_file(spark, tables_dir, JUNE_POLICY_FILE), POLICY_KEYS, POLICY_TRACKED)
    delta = with_digests(_policy_file(spark, tables_dir, POLICY_DELTAS[0]), POLICY_KEYS, POLICY_TRACKED)
    wh.create("sales", "insurance", june.select(*POLICY_LAYOUT).schema, POLICY_PARTITIONS)
    wh.append("sales", "insurance", june)
    wh.append("sales", "insurance", delta)
    return wh.read("sales", "insurance")


def insurance_overwrite_partitions(spark: SparkSession, tables_dir: str,
                                   warehouse: Warehouse | None = None) -> DataFrame:
    """Replace only the county partitions present in the June delta."""
    wh = _warehouse(spark, warehouse, "overwrite-partitions")
    june = with_digests(_policy_file(spark, tables_dir, JUNE_POLICY_FILE), POLICY_KEYS, POLICY_TRACKED)
    delta = with_digests(_policy_file(spark, tables_dir, POLICY_DELTAS[0]), POLICY_KEYS, POLICY_TRACKED)
    wh.create("sales", "insurance", june.select(*POLICY_LAYOUT).schema, POLICY_PARTITIONS)
    wh.append("sales", "insurance", june)
    wh.overwrite_partitions("sales", "insurance", delta)
    return wh.read("sales", "insurance")


def person_flat_overwrite(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Unpartitioned table of the January person rows, replaced by its rows whose id
    the February file lacks plus every February row (computed from the table
    itself, so the write is staged)."""
    wh = _warehouse(spark, warehouse, "overwrite-table")
    jan = file_rows(spark, tables_dir, "person_rows", FIRST_PERSON_FILE, PERSON_COLUMNS)
    feb = file_rows(spark, tables_dir, "person_rows", SECOND_PERSON_FILE, PERSON_COLUMNS)
    wh.create("crm", "personal_flat", jan.schema)
    wh.append("crm", "personal_flat", jan)
    current = wh.read("crm", "personal_flat")
    kept = current.withColumn("_k", F.struct("id")).join(
        feb.select(F.struct("id").alias("_k")), "_k", "left_anti").drop("_k")
    wh.replace("crm", "personal_flat", kept.unionByName(feb))
    return wh.read("crm", "personal_flat")


def lineitem_duplicate_keys(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Refuse a Type 1 load of lineitem keyed by (l_orderkey, l_linenumber) and
    report every repeated key with its row and distinct-row counts."""
    from tidewater.operators.quality import DuplicateKeyError, duplicate_keys, require_unique_keys

    wh = _warehouse(spark, warehouse, "lineitem-load")
    rows = table(spark, tables_dir, "lineitem")
    keys = ["l_orderkey", "l_linenumber"]
    report = duplicate_keys(rows, keys)
    try:
        require_unique_keys(rows, keys)
        load_file(wh, "sales", "lineitem", rows, 1, keys)
    except DuplicateKeyError:
        pass
    return report.select(*keys, "n_rows", "n_distinct_rows")
