"""Row digests and value rendering.

A digest is the lowercase hex SHA-256 of the values rendered as text, each one
followed by ``_`` (the last one included); NULL is rendered as ``null``.  So the key
``448094`` hashes the string ``448094_`` and ``('FL', 'IN', '1322376.3')`` hashes
``FL_IN_1322376.3_``.  The encoding is ambiguous on purpose of compatibility with
tables written by earlier loaders: ``('a_', 'b')`` and ``('a', '_b')`` share a digest,
as do NULL and the string ``'null'``.  Merges therefore never decide change or key
identity on digests; they compare the values themselves.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# End date of an open (current) Type 2 version.
HIGH_DATE = _dt.date(9999, 12, 31)


def as_text(col: Column | str, dtype: T.DataType | None = None) -> Column:
    """Render a value as the text that goes into a digest.

    Strings are taken byte for byte, timestamps as ``yyyy-MM-dd HH:mm:ss``,
    decimals with their declared scale, everything else with Spark's cast to string.
    """
    c = F.col(col) if isinstance(col, str) else col
    if dtype is None or isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.TimestampNTZType):
        # date_format would move a zone-free value through the session's zone.
        return F.substring(c.cast("string"), 1, 19)
    if isinstance(dtype, T.TimestampType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """Digest of ``columns`` of ``df`` in the given order (see module docstring)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [
        F.concat(F.coalesce(as_text(F.col(c), types[c]), F.lit("null")), F.lit("_"))
        for c in columns
    ]
    body = F.concat(*parts) if parts else F.lit("")
    return F.sha2(body, 256)


def key_struct(columns: Sequence[str]) -> Column:
    """A non-null struct of the key columns.

    Spark compares structs field by field with NULL equal to NULL, so joining and
    grouping on this column matches keys exactly, NULL keys included, while staying
    a plain equi-join that can reuse hash partitioning across stages.
    """
    return F.struct(*[F.col(c) for c in columns])
