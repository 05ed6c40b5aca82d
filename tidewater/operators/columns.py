"""Column preparation for dimension tables: digests, audit columns and layouts."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.digest import HIGH_DATE, digest

DIGEST_COLUMNS = ("primarykey", "recordhash")
AUDIT_COLUMNS = ("activeflag", "start_date", "end_date")
RESERVED_COLUMNS = DIGEST_COLUMNS + AUDIT_COLUMNS


class LoadSpecError(ValueError):
    """A load cannot run: bad key or partition lists, reserved or missing columns."""


def tracked_columns(columns: Sequence[str], keys: Sequence[str]) -> list[str]:
    """Every non-key column, in the given (file) order."""
    return [c for c in columns if c not in keys]


def check_source_columns(
    columns: Sequence[str],
    keys: Sequence[str],
    partitions: Sequence[str] = (),
    scd_type: int = 1,
) -> None:
    """Refuse a source whose columns clash with the stored layout.

    Key columns must exist; source columns may not reuse a digest or audit name
    (they would be silently overwritten); partition columns must be source columns,
    or for Type 2 also the audit column ``activeflag``.
    """
    if not keys:
        raise LoadSpecError("no key columns given")
    clash = sorted(set(columns) & set(RESERVED_COLUMNS))
    if clash:
        raise LoadSpecError(f"source columns use reserved names: {clash}")
    missing = [k for k in keys if k not in columns]
    if missing:
        raise LoadSpecError(f"key columns not in source: {missing}")
    allowed = set(columns) | (set(AUDIT_COLUMNS) if scd_type == 2 else set())
    bad = [p for p in partitions if p not in allowed]
    if bad:
        raise LoadSpecError(f"partition columns not in source: {bad}")


def with_digests(
    df: DataFrame, keys: Sequence[str], tracked: Sequence[str] | None = None
) -> DataFrame:
    """Add ``primarykey`` (digest of the keys) and ``recordhash`` (digest of the
    tracked columns, by default every non-key column in file order)."""
    if tracked is None:
        tracked = tracked_columns(df.columns, keys)
    return df.withColumns(
        {"primarykey": digest(df, keys), "recordhash": digest(df, tracked)}
    )


def _date(value: _dt.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.to_date(F.lit(value))
    return F.lit(value)


def with_audit_columns(df: DataFrame, load_date: _dt.date | str | Column) -> DataFrame:
    """Stamp rows as open versions: ``activeflag`` 1 from the load date on."""
    return df.withColumns(
        {
            "activeflag": F.lit(1).cast("int"),
            "start_date": _date(load_date),
            "end_date": F.lit(HIGH_DATE),
        }
    )


def stored_layout(
    source_columns: Sequence[str], partitions: Sequence[str] = (), scd_type: int = 1
) -> list[str]:
    """Stored column order: source columns, digests, audit columns (Type 2), with
    partition columns moved to the end in the given order."""
    base = list(source_columns) + list(DIGEST_COLUMNS)
    if scd_type == 2:
        base += list(AUDIT_COLUMNS)
    return [c for c in base if c not in partitions] + list(partitions)


def align(df: DataFrame, layout: Sequence[str]) -> DataFrame:
    """Project ``df`` onto ``layout`` by name; a missing column is an error."""
    missing = [c for c in layout if c not in df.columns]
    if missing:
        raise LoadSpecError(f"columns missing for layout: {missing}")
    return df.select(*[F.col(c) for c in layout])
