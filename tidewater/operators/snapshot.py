"""Cleaning a source snapshot before it is merged.

Within one file, identical rows count once.  A key whose rows still differ is
*ambiguous*: the file contradicts itself, so none of its rows is loaded and the
stored state of that key is kept.  Both facts come out of one aggregation keyed by
the business key: the least and greatest row per key are equal exactly when the
key is clean.  min/max aggregate partially before the shuffle, so a key that holds
a large share of the rows costs one row per map task, not one task for all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.digest import key_struct

KEY = "_k"


def rows_by_key(df: DataFrame, keys: Sequence[str], protected: DataFrame | None = None) -> DataFrame:
    """One row per key: ``_k``, ``_row`` (a struct of the data columns, the least of the
    key's rows), ``_clean`` (whether all its rows are equal) and ``_copies`` (how many).

    Keys of ``protected`` (key columns only) that have no row get ``_copies`` 0."""
    rows = df.select(key_struct(keys).alias(KEY), F.struct(*df.columns).alias("_row"))
    if protected is not None:
        rows = rows.unionByName(protected.select(key_struct(keys).alias(KEY)), allowMissingColumns=True)
    found = rows.groupBy(KEY).agg(F.min("_row").alias("_row"), F.max("_row").alias("_last"), F.count("_row").alias("_copies"))
    return found.select(KEY, "_row", (F.col("_row") == F.col("_last")).alias("_clean"), "_copies")
