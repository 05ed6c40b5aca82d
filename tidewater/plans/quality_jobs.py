"""Named data-quality jobs over the source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import quality
from tidewater.plans.inputs import PERSON_COLUMNS, POLICY_COLUMNS, table
from tidewater.sources.tables import Warehouse

# (row table, key column, data columns, pattern of full monthly snapshots)
SOURCE_KINDS = [
    ("policy_rows", "policyID", POLICY_COLUMNS, r"^insurance_\d{4}-\d{2}-\d{2}\.csv$"),
    ("person_rows", "id", PERSON_COLUMNS, r"^personal_\d{4}-\d{2}-\d{2}\.csv$"),
]


def _per_kind(spark, tables_dir, build):
    out = None
    for name, key, cols, pattern in SOURCE_KINDS:
        part = build(table(spark, tables_dir, name), key, cols, pattern)
        out = part if out is None else out.unionByName(part)
    return out


def source_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file, every key on more than one row and whether its rows agree."""
    return _per_kind(spark, tables_dir,
                     lambda rows, key, cols, _: quality.file_duplicate_keys(rows, key, cols))


def source_row_validation(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Source rows that cannot load cleanly, with the reason; also written to a
    quarantine table."""
    flagged = _per_kind(spark, tables_dir, lambda rows, key, cols, _: quality.row_problems(rows, key, cols))
    wh = warehouse if warehouse is not None else Warehouse.scratch(spark, "row-validation")
    wh.save("quality", "quarantined_rows", flagged)
    return wh.read("quality", "quarantined_rows")


def snapshot_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of keys new, changed, same, missing and ambiguous for every full
    snapshot against the previous snapshot of its kind."""
    def build(rows, key, cols, pattern):
        snaps = rows.where(F.col("file_name").rlike(pattern))
        # Only distinct file names pass through this unpartitioned window.
        order = snaps.select("file_name").distinct().select(
            F.lit(key).alias("kind"), "file_name",
            F.dense_rank().over(Window.orderBy("file_name")).alias("seq"))
        return quality.snapshot_comparison(snaps.select("file_name", *cols), key, cols, order)
    return _per_kind(spark, tables_dir, build)


def approx_distinct_keys_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct business keys per source file (exact counts)."""
    return _per_kind(spark, tables_dir,
                     lambda rows, key, cols, _: quality.distinct_key_counts(rows, key))
