"""The Type 2 policy history: full snapshots and delta files in one table.

A flag in the manifest says for each file whether policies it lacks are closed.  The
history can be built from all files, and a file that comes late, or that should never
have been loaded, can be merged into or taken out of the stored table at its own date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import timeline
from tidewater.operators.timeline import DatedFile
from tidewater.plans.dimension_jobs import POLICY_TRACKED
from tidewater.plans.history_jobs import POLICY_TYPE2_LAYOUT
from tidewater.plans.inputs import POLICY_COLUMNS, POLICY_KEYS, POLICY_PARTITIONS, date_in_name, snapshot_files, table
from tidewater.session import scratch_root
from tidewater.sources.tables import Warehouse

SCHEMA, TABLE, ASIDE = "sales", "insurance_history", "insurance_history_aside"
LATE_FILE = "insurance_2024-03-01.csv"
WRONG_FILE = "insurance_2024-04-01.csv"


def policy_files(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[DatedFile]]:
    """Rows of all policy files, and the listed files with their closing rule in date
    order.  A file's rule is that of its first manifest row (lowest ``file_id``)."""
    rows = table(spark, tables_dir, "policy_rows").unionByName(table(spark, tables_dir, "policy_rows_later"))
    rows = rows.select("file_name", *POLICY_COLUMNS)
    specs = table(spark, tables_dir, "history_manifest").groupBy("file_name").agg(F.min(F.struct("file_id", "close_missing")).alias("m"))
    arrived = rows.select("file_name").distinct().join(specs, "file_name").select("file_name", "m.close_missing").collect()
    return rows, timeline.in_date_order(DatedFile(r.file_name, date_in_name(r.file_name), bool(r.close_missing)) for r in arrived)


def _load(wh: Warehouse, rows: DataFrame, files: list[DatedFile]) -> None:
    """Write the history of ``files`` in the given order, and the rows of ambiguous policies."""
    listed = timeline.file_table(wh.spark, files)
    found = timeline.appearances(rows, listed, POLICY_KEYS, POLICY_TRACKED)
    wh.save(SCHEMA, TABLE, timeline.versions(found, POLICY_KEYS, POLICY_TRACKED, POLICY_TYPE2_LAYOUT), POLICY_PARTITIONS)
    wh.save(SCHEMA, ASIDE, timeline.set_aside(rows, listed, POLICY_KEYS, POLICY_TRACKED))


def _splice(wh: Warehouse, rows: DataFrame, files: list[DatedFile], name: str, withdraw: bool = False) -> None:
    """Change the stored history by one file, rewriting only the counties it changes."""
    scratch_root(wh.spark)
    change = timeline.spliced(wh.read(SCHEMA, TABLE), rows, files, name, POLICY_KEYS, POLICY_TRACKED, withdraw)
    wh.replace_partitions(SCHEMA, TABLE, change.table, change.touched)
    listed = timeline.file_table(wh.spark, [f for f in files if not (withdraw and f.name == name)])
    wh.replace(SCHEMA, ASIDE, timeline.set_aside(rows, listed, POLICY_KEYS, POLICY_TRACKED))


def _warehouse(spark: SparkSession, warehouse: Warehouse | None) -> Warehouse:
    return warehouse if warehouse is not None else Warehouse.scratch(spark, "policy-history")


def snapshots_and_deltas(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Policy history of all listed files, each closing missing policies or not as the
    manifest says."""
    wh = _warehouse(spark, warehouse)
    _load(wh, *policy_files(spark, tables_dir))
    return wh.read(SCHEMA, TABLE)


def late_file_merged(spark: SparkSession, tables_dir: str, late: str = LATE_FILE, warehouse: Warehouse | None = None) -> DataFrame:
    """Policy history in which one file arrived after all others; it equals the history
    loaded in date order."""
    wh = _warehouse(spark, warehouse)
    rows, files = policy_files(spark, tables_dir)
    _load(wh, rows, [f for f in files if f.name != late])
    _splice(wh, rows, files, late)
    return wh.read(SCHEMA, TABLE)


def file_withdrawn(spark: SparkSession, tables_dir: str, wrong: str = WRONG_FILE, warehouse: Warehouse | None = None) -> DataFrame:
    """Policy history after one of its files was taken out again; it equals the history
    loaded without that file."""
    wh = _warehouse(spark, warehouse)
    rows, files = policy_files(spark, tables_dir)
    _load(wh, rows, files)
    _splice(wh, rows, files, wrong, withdraw=True)
    return wh.read(SCHEMA, TABLE)


def deltas_after_snapshots(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Policy history of the monthly snapshots, carried on with the delta files; no
    file closes policies it lacks."""
    wh = _warehouse(spark, warehouse)
    names = [n for kind in (r"^insurance_\d{4}-\d{2}-01\.csv$", r"^insurance_delta_\d{4}-\d{2}-\d{2}\.csv$")
             for n in snapshot_files(spark, tables_dir, "policy_rows", kind)]
    rows = table(spark, tables_dir, "policy_rows").select("file_name", *POLICY_COLUMNS)
    _load(wh, rows, [DatedFile(n, date_in_name(n)) for n in names])
    return wh.read(SCHEMA, TABLE)
