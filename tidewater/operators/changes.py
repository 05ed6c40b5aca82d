"""Change detection between a source file and a stored dimension table.

Keys and values are compared on the values themselves with NULL equal to NULL,
never on digests (which cannot tell ``('a_','b')`` from ``('a','_b')``).  Every
comparison is an equi-join on a struct of the compared columns, which Spark treats
as a null-safe equality that still hashes and shuffles like a plain key.

Type 1 views:
  * :func:`changed_rows`   source rows that are new or modified (anti join)
  * :func:`unchanged_rows` stored rows the source repeats exactly (semi join)

Type 2 views all start from :func:`pair_open_versions`, a full outer join of the
open stored versions with the source rows of the same key.  Closed versions never
enter the join: they are history and pass straight through.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.digest import HIGH_DATE, key_struct
from tidewater.operators.columns import with_audit_columns, with_digests

INSERT, UPSERT, NOACTION = "INSERT", "UPSERT", "NOACTION"


def changed_rows(source: DataFrame, target: DataFrame, keys: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """Source rows with no stored row of the same key and the same tracked values.

    Every such source row is kept, repeats included."""
    cols = list(keys) + list(tracked)
    t = target.select(F.struct(*cols).alias("_r"))
    return (
        source.withColumn("_r", F.struct(*cols))
        .join(t, "_r", "left_anti")
        .drop("_r")
    )


def unchanged_rows(source: DataFrame, target: DataFrame, keys: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """Stored rows that some source row repeats exactly; each stored row once."""
    cols = list(keys) + list(tracked)
    s = source.select(F.struct(*cols).alias("_r"))
    return (
        target.withColumn("_r", F.struct(*cols))
        .join(s, "_r", "left_semi")
        .drop("_r")
    )


def is_open(end_date: Column | str = "end_date") -> Column:
    c = F.col(end_date) if isinstance(end_date, str) else end_date
    return c == F.lit(HIGH_DATE)


def values_differ(left: str, right: str, tracked: Sequence[str]) -> Column:
    """True when any tracked field of struct ``left`` differs from ``right``."""
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return ~same


def pair_open_versions(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
) -> DataFrame:
    """Pair every open stored version with every source row of the same key.

    Returns one row per pair or unpaired row with struct columns ``_t`` (stored
    version, NULL if none) and ``_s`` (source row, NULL if none) and ``action``:
    UPSERT for a pair whose tracked values differ, INSERT for a lone source row,
    NOACTION otherwise.  Closed versions are appended as NOACTION without joining.
    Repeated keys on either side multiply pairs, as a join does.
    """
    t_open = target.where(is_open()).select(
        key_struct(keys).alias("_k"), F.struct(*target.columns).alias("_t")
    )
    s = source.select(key_struct(keys).alias("_k"), F.struct(*source.columns).alias("_s"))
    pairs = t_open.join(s, "_k", "full")
    action = (
        F.when(F.col("_t").isNull(), F.lit(INSERT))
        .when(F.col("_s").isNull(), F.lit(NOACTION))
        .when(values_differ("_t", "_s", tracked), F.lit(UPSERT))
        .otherwise(F.lit(NOACTION))
    )
    pairs = pairs.select("_t", "_s", action.alias("action"))
    closed = target.where(~is_open()).select(
        F.struct(*target.columns).alias("_t"),
        F.lit(None).cast(s.schema["_s"].dataType).alias("_s"),
        F.lit(NOACTION).alias("action"),
    )
    return pairs.unionByName(closed)


def carried_versions(pairs: DataFrame) -> DataFrame:
    """Stored versions a Type 2 merge keeps as they are (NOACTION), once per pair."""
    return pairs.where((F.col("action") == NOACTION) & F.col("_t").isNotNull()).select("_t.*")


def _as_new_versions(rows: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                     load_date: _dt.date, layout: Sequence[str]) -> DataFrame:
    out = with_audit_columns(with_digests(rows, keys, tracked), load_date)
    return out.select(*layout)


def inserted_versions(pairs: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                      load_date: _dt.date, layout: Sequence[str]) -> DataFrame:
    """First open versions for source rows whose key has no open version."""
    rows = pairs.where(F.col("action") == INSERT).select("_s.*")
    return _as_new_versions(rows, keys, tracked, load_date, layout)


def successor_versions(pairs: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                       load_date: _dt.date, layout: Sequence[str]) -> DataFrame:
    """New open versions for source rows that differ from their open version."""
    rows = pairs.where(F.col("action") == UPSERT).select("_s.*")
    return _as_new_versions(rows, keys, tracked, load_date, layout)


def expired_versions(pairs: DataFrame, load_date: _dt.date) -> DataFrame:
    """Open versions superseded by a differing source row, closed the day before
    the load (a version that starts on the load date thus ends before it starts)."""
    closed = F.col("_t").withField("activeflag", F.lit(0).cast("int")).withField(
        "end_date", F.date_sub(F.lit(load_date), 1)
    )
    return pairs.where(F.col("action") == UPSERT).select(closed.alias("_t")).select("_t.*")
