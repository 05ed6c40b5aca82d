"""Named jobs over stored person history and over rebuilt Type 2 histories."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import history as hist
from tidewater.operators.columns import stored_layout
from tidewater.operators.quality import digest_mismatches
from tidewater.plans.dimension_jobs import PERSON_LAYOUT, PERSON_TRACKED, POLICY_TRACKED, store_person_history
from tidewater.plans.inputs import (
    PERSON_COLUMNS,
    PERSON_KEYS,
    POLICY_COLUMNS,
    POLICY_KEYS,
    POLICY_PARTITIONS,
    date_in_name_col,
    table,
)
from tidewater.sources.tables import Warehouse

POINT_IN_TIME_DAY = _dt.date(2023, 6, 30)
MONTHLY_POLICY = r"^insurance_\d{4}-\d{2}-\d{2}\.csv$"
MONTHLY_PERSON = r"^personal_\d{4}-\d{2}-\d{2}\.csv$"
POLICY_TYPE2_LAYOUT = stored_layout(POLICY_COLUMNS, POLICY_PARTITIONS, 2)


def person_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every person id whose stored versions break a history rule."""
    return hist.integrity_problems(table(spark, tables_dir, "person_history"), "id")


def person_point_in_time(spark: SparkSession, tables_dir: str, day: _dt.date = POINT_IN_TIME_DAY) -> DataFrame:
    """Each stored person version valid on ``day``."""
    return hist.valid_on(table(spark, tables_dir, "person_history"), day).select(*PERSON_LAYOUT)


def person_history_repair(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The stored person history with one unbroken chain of versions per person, so that
    later loads need not set persons aside."""
    wh = warehouse if warehouse is not None else Warehouse.scratch(spark, "history-repair")
    store_person_history(spark, tables_dir, wh)
    wh.replace("crm", "personal", hist.repaired(wh.read("crm", "personal"), PERSON_KEYS, PERSON_TRACKED, PERSON_LAYOUT))
    return wh.read("crm", "personal")


def person_current_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current Type 1 state of each person, derived from the Type 2 history."""
    cols = ["id", "first_name", "email", "gender", "primarykey", "recordhash", "start_date"]
    return hist.current_versions(table(spark, tables_dir, "person_history"), "id", cols)


def person_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which tracked person columns changed between consecutive stored versions."""
    return hist.change_log(table(spark, tables_dir, "person_history"), "id", PERSON_TRACKED)


def person_digest_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored person versions whose digests do not match their values."""
    return digest_mismatches(table(spark, tables_dir, "person_history"), PERSON_KEYS, PERSON_TRACKED)


def notes_person_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every note with the version of its person valid on the note's (UTC) day."""
    notes = (
        table(spark, tables_dir, "notes")
        .select("note_id", "person_id", "created_at")
        .where(F.col("person_id").isNotNull())
        .dropDuplicates(["note_id"])
    )
    # The calendar day in UTC, whatever the session time zone.
    day = F.to_date(F.date_format(F.to_utc_timestamp(F.col("created_at"), F.current_timezone()), "yyyy-MM-dd"))
    out = hist.attach_version_as_of(
        notes, table(spark, tables_dir, "person_history"), "person_id", day, "id",
        ["first_name", "email", "gender"])
    return out.select(
        "note_id", "person_id", "created_at",
        F.col("_version.start_date").alias("version_start_date"),
        F.col("_version.first_name").alias("first_name"),
        F.col("_version.email").alias("email"),
        F.col("_version.gender").alias("gender"),
    )


def _snapshots(spark, tables_dir, table_name, pattern, columns):
    rows = table(spark, tables_dir, table_name).where(F.col("file_name").rlike(pattern))
    # seq: position of the file in name order (dates in names sort as text).
    # Only the distinct file names go through this unpartitioned window.
    files = rows.select("file_name").distinct().select(
        "file_name", F.dense_rank().over(Window.orderBy("file_name")).alias("seq"))
    return rows.join(files, "file_name").select("seq", date_in_name_col().alias("load_date"), *columns)


def person_history_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person Type 2 history rebuilt from the monthly snapshots alone, each
    loaded on the date in its name; absent persons stay open."""
    snaps = _snapshots(spark, tables_dir, "person_rows", MONTHLY_PERSON, PERSON_COLUMNS)
    return hist.rebuild_history(snaps, PERSON_KEYS, PERSON_TRACKED, PERSON_LAYOUT)


def person_history_close_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person history from the monthly snapshots where a person missing from a
    snapshot has their open version closed."""
    snaps = _snapshots(spark, tables_dir, "person_rows", MONTHLY_PERSON, PERSON_COLUMNS)
    return hist.rebuild_history(snaps, PERSON_KEYS, PERSON_TRACKED, PERSON_LAYOUT, close_missing=True)


def insurance_history(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Dated history of policies from the monthly insurance snapshots, stored as a
    Type 2 table partitioned by county (a policy that moves county leaves its
    closed version in the old partition)."""
    snaps = _snapshots(spark, tables_dir, "policy_rows", MONTHLY_POLICY, POLICY_COLUMNS)
    rebuilt = hist.rebuild_history(snaps, POLICY_KEYS, POLICY_TRACKED, POLICY_TYPE2_LAYOUT)
    wh = warehouse if warehouse is not None else Warehouse.scratch(spark, "insurance-history")
    wh.save("sales", "insurance_history", rebuilt, POLICY_PARTITIONS,
            properties={"tidewater.tracked_columns": ",".join(POLICY_TRACKED)})
    return wh.read("sales", "insurance_history")


def county_insured_value_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per county and month start (January to June 2024): policies valid that day
    and their total insured value from the policy history."""
    history = insurance_history(spark, tables_dir)
    days = [_dt.date(2024, m, 1) for m in range(1, 7)]
    tiv = F.expr("try_cast(trim(tiv_2012) as decimal(38,2))")
    covered = F.filter(F.array(*[F.lit(d) for d in days]),
                       lambda d: (F.col("start_date") <= d) & (d <= F.col("end_date")))
    per_day = history.select("county", tiv.alias("_tiv"), F.explode(covered).alias("as_of"))
    return per_day.groupBy("as_of", "county").agg(
        F.count(F.lit(1)).alias("n_policies"),
        F.sum("_tiv").cast("decimal(38,2)").alias("total_tiv"),
        F.count(F.when(F.col("_tiv").isNull(), 1)).alias("n_missing_tiv"),
    )
