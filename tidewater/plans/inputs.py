"""Reading the source tables of a job folder.

A job folder holds one Parquet dataset per table (``<folder>/<name>.parquet``).
Source *files* arrive as rows of ``policy_rows`` / ``person_rows`` (one row per
line, every field a string) or as raw lines in ``source_lines``; reading one file is
a filter on ``file_name`` that Spark pushes into the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt
import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Data columns of the two row-shaped source tables, in file order.
POLICY_COLUMNS = ["policyID", "statecode", "county", "eq_site_limit", "hu_site_limit",
                  "tiv_2012", "construction", "line"]
PERSON_COLUMNS = ["id", "first_name", "email", "gender"]
POLICY_KEYS = ["policyID"]
PERSON_KEYS = ["id"]
PERSON_PARTITIONS = ["activeflag", "gender"]
POLICY_PARTITIONS = ["county"]

_DATE_IN_NAME = re.compile(r"(\d{4}-\d{2}-\d{2})")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def file_rows(spark: SparkSession, tables_dir: str, table_name: str, file_name: str,
              columns: list[str], with_row_id: bool = False) -> DataFrame:
    """The rows of one source file, as its string data columns."""
    cols = (["row_id"] if with_row_id else []) + columns
    return table(spark, tables_dir, table_name).where(F.col("file_name") == file_name).select(*cols)


def date_in_name(file_name: str) -> _dt.date:
    """The ``YYYY-MM-DD`` date a snapshot file carries in its name."""
    m = _DATE_IN_NAME.search(file_name)
    if not m:
        raise ValueError(f"no date in file name {file_name!r}")
    return _dt.date.fromisoformat(m.group(1))


def date_in_name_col(col: str = "file_name"):
    """Column expression for the date in a file name."""
    return F.to_date(F.regexp_extract(F.col(col), r"(\d{4}-\d{2}-\d{2})", 1))


def snapshot_files(spark: SparkSession, tables_dir: str, table_name: str, pattern: str) -> list[str]:
    """Names of the files of a row table whose name matches ``pattern`` (a Java
    regex), in name order.  Only the distinct names reach the driver."""
    names = (
        table(spark, tables_dir, table_name)
        .where(F.col("file_name").rlike(pattern))
        .select("file_name").distinct().orderBy("file_name").collect()
    )
    return [r.file_name for r in names]
