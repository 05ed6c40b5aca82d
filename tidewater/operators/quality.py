"""Data-quality reports on source files and stored dimension tables.

Every report is built from aggregations that combine partially before the shuffle
(so a key holding a large share of rows does not land in one task) and from joins
that adaptive execution can split when skewed.  None needs a window over a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.digest import digest, key_struct


class DuplicateKeyError(ValueError):
    """A Type 1 source file holds the same key on more than one row."""


def duplicate_keys(df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key that occurs on more than one row: the key columns,
    ``n_rows`` and ``n_distinct_rows`` (distinct over ``columns``, default all;
    NULL equal to NULL)."""
    keys = list(keys)
    columns = list(columns or df.columns)
    extra = [c for c in columns if c not in keys]
    per_row = df.groupBy(*keys, *extra).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy(*keys)
        .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"))
        .where(F.col("n_rows") > 1)
    )


def require_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`DuplicateKeyError` if any key occurs twice (checks only
    whether one exists; nothing is collected)."""
    dup = df.groupBy(key_struct(keys).alias("_k")).count().where(F.col("count") > 1)
    if dup.limit(1).count() > 0:
        raise DuplicateKeyError(f"source repeats keys {list(keys)}")


def file_duplicate_keys(rows: DataFrame, key: str, data_columns: Sequence[str]) -> DataFrame:
    """Per file and key with at least two rows: ``file_name``, ``key`` (as text,
    NULL for the NULL key), ``n_rows``, ``n_distinct`` over the data columns."""
    report = duplicate_keys(rows, ["file_name", key], ["file_name", *data_columns])
    return report.select(
        "file_name", F.col(key).cast("string").alias("key"), "n_rows",
        F.col("n_distinct_rows").alias("n_distinct"))


def row_problems(rows: DataFrame, key: str, data_columns: Sequence[str]) -> DataFrame:
    """Rows that cannot load cleanly, with the first reason that applies:
    ``null_key``; ``conflicting_key`` (same file and key, different data values);
    ``repeated_row`` (an earlier row of the same file has identical data values).
    Returns ``file_name``, ``row_id``, ``reason``."""
    data = list(data_columns)
    per_key = (
        rows.select("file_name", F.col(key).alias("_key"), F.struct(*data).alias("_row"))
        .groupBy("file_name", "_key")
        .agg(F.min("_row").alias("_lo"), F.max("_row").alias("_hi"))
        .where(F.col("_lo") != F.col("_hi"))
        .select("file_name", F.struct("_key").alias("_kk"), F.lit(True).alias("_conflict"))
    )
    first_copy = (
        rows.groupBy("file_name", F.struct(*data).alias("_row"))
        .agg(F.min("row_id").alias("_first_id"))
    )
    flagged = (
        rows.select("file_name", "row_id", F.col(key).alias("_key"), F.struct(*data).alias("_row"))
        .withColumn("_kk", F.struct("_key"))
        .join(per_key, ["file_name", "_kk"], "left")
        .join(first_copy, ["file_name", "_row"], "left")
    )
    reason = (
        F.when(F.col("_key").isNull(), F.lit("null_key"))
        .when(F.col("_conflict"), F.lit("conflicting_key"))
        .when(F.col("row_id") > F.col("_first_id"), F.lit("repeated_row"))
    )
    return flagged.select("file_name", "row_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def digest_mismatches(history: DataFrame, keys: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """Stored versions whose ``primarykey`` or ``recordhash`` do not match their
    values; one row per stored row, with a flag per digest."""
    bad_pk = F.col("primarykey") != digest(history, keys)
    bad_rh = F.col("recordhash") != digest(history, tracked)
    return (
        history.select(*keys, "start_date", "end_date",
                       bad_pk.alias("bad_primarykey"), bad_rh.alias("bad_recordhash"))
        .where(F.col("bad_primarykey") | F.col("bad_recordhash"))
    )


def distinct_key_counts(rows: DataFrame, key: str) -> DataFrame:
    """Number of distinct non-NULL keys per ``file_name``, compared as strings.

    Keys are made distinct within the scanning tasks first and then spread by file
    and key, so a large file is counted by many tasks.  Returns ``file_name``,
    ``est_distinct_keys`` (double; 0 for a file whose keys are all NULL).
    """
    return rows.groupBy("file_name").agg(
        F.count_distinct(F.col(key).cast("string")).cast("double").alias("est_distinct_keys"))


def snapshot_comparison(rows: DataFrame, key: str, data_columns: Sequence[str], file_order: DataFrame) -> DataFrame:
    """Compare each snapshot file with the previous one of its kind.

    ``rows`` hold ``file_name``, the key and data columns; ``file_order`` maps each
    compared ``file_name`` to ``kind`` and ``seq`` (1, 2, ... within a kind).
    Each key's state per file is computed once (clean value, or ambiguous); every
    file then meets its predecessor in one full outer join keyed by
    (kind, pair number, key).  Returns per compared file the counts of keys new,
    changed, same, missing and ambiguous.
    """
    values = [c for c in data_columns if c != key]
    states = (
        rows.join(file_order, "file_name")
        .select("kind", "seq", "file_name", F.struct(F.col(key)).alias("_k"), F.struct(*values).alias("_row"))
        .groupBy("kind", "seq", "file_name", "_k")
        .agg(F.min("_row").alias("_lo"), F.max("_row").alias("_hi"))
        .select("kind", "seq", "file_name", "_k",
                (F.col("_lo") != F.col("_hi")).alias("_amb"), F.col("_lo").alias("_v"))
    )
    cur = states.where(F.col("seq") > 1).select("kind", F.col("seq").alias("pair"), F.col("file_name").alias("cur_file"), "_k",
                        F.col("_amb").alias("c_amb"), F.col("_v").alias("c_v"))
    prev = states.select("kind", (F.col("seq") + 1).alias("pair"), F.col("file_name").alias("prev_file"), "_k",
                         F.col("_amb").alias("p_amb"), F.col("_v").alias("p_v"))
    joined = cur.join(prev, ["kind", "pair", "_k"], "full")
    amb = F.coalesce(F.col("c_amb"), F.lit(False)) | F.coalesce(F.col("p_amb"), F.lit(False))
    status = (
        F.when(amb, F.lit("ambiguous"))
        .when(F.col("p_v").isNull(), F.lit("new"))
        .when(F.col("c_v").isNull(), F.lit("missing"))
        .when(F.col("c_v") == F.col("p_v"), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    counted = joined.select("kind", "pair", status.alias("status")).groupBy("kind", "pair").agg(
        *[F.count(F.when(F.col("status") == s, 1)).alias(f"n_{s}")
          for s in ("new", "changed", "same", "missing", "ambiguous")])
    names = file_order.select("kind", F.col("seq").alias("pair"), F.col("file_name"))
    prev_names = file_order.select("kind", (F.col("seq") + 1).alias("pair"), F.col("file_name").alias("previous_file"))
    return (
        counted.join(names, ["kind", "pair"]).join(prev_names, ["kind", "pair"])
        .select("file_name", "previous_file", "n_new", "n_changed", "n_same", "n_missing", "n_ambiguous")
    )
