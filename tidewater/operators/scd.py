"""Type 1 and Type 2 dimension merges.

Both merges take the raw rows of one source file and the stored table (``None``
for a first load) and tell, per key, what becomes of the file's rows and of the
stored ones.  Everything else is read from that one result: the new table, the
refused keys, the counts per outcome and the rows that change.

Type 1 is snapshot replacement: the table becomes the file.  Keys absent from the
file disappear (``missing="delete"``), unless the file is a delta
(``missing="keep"``), in which case stored rows of unmentioned keys stay.

Type 2 keeps dated history.  Only *open* versions (``end_date = 9999-12-31``) are
joined with the file; closed history is carried through untouched and never
shuffled.

Either merge is one full outer join keyed by the business key.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.digest import key_struct
from tidewater.operators.changes import is_open
from tidewater.operators.columns import (
    check_source_columns,
    stored_layout,
    tracked_columns,
    with_audit_columns,
    with_digests,
)
from tidewater.operators.snapshot import KEY, rows_by_key

NEW, CHANGED, UNCHANGED, REMOVED = "new", "changed", "unchanged", "removed"
CONFLICTING, SEVERAL_OPEN = "conflicting_key", "several_open_versions"


@dataclass
class MergeResult:
    """``outcomes`` has one row per key of the file or of the joined stored rows:

    * ``_k``: the key struct
    * ``outcome``: ``new``, ``changed``, ``unchanged`` or ``removed``; ``conflicting_key`` or
      ``several_open_versions`` for refused keys; NULL for stored keys the file does not concern
    * ``copies``: how many rows of the file have the key
    * ``new``: the key's stored rows after the merge (structs in ``layout``)
    * ``old``: those before it, NULL if they are the same

    ``closed`` holds the stored rows that took no part (closed Type 2 versions)."""

    outcomes: DataFrame
    closed: DataFrame | None
    layout: list[str]

    @property
    def current(self) -> DataFrame:
        """The stored rows after the merge, without ``closed``."""
        return self.outcomes.select(F.explode("new").alias("_v")).select("_v.*")

    @property
    def table(self) -> DataFrame:
        """The complete new table."""
        return self.current if self.closed is None else self.current.unionByName(self.closed)

    @property
    def touched(self) -> DataFrame:
        """The rows that came or went."""
        differing = F.concat(F.array_except("old", "new"), F.array_except("new", "old"))
        return self.outcomes.select(F.explode(differing).alias("_v")).select("_v.*")

    def refused(self, reason: str) -> DataFrame:
        return self.outcomes.where(F.col("outcome") == reason).select(KEY)

    @property
    def ambiguous_keys(self) -> DataFrame:
        """Keys of the file with differing rows; none of them was loaded."""
        return self.refused(CONFLICTING)

    @property
    def blocked_keys(self) -> DataFrame:
        """Keys with several open stored versions; their file rows were ignored."""
        return self.refused(SEVERAL_OPEN)


class LoadDateError(ValueError):
    """A Type 2 load is dated before an open version it would close."""


def _joined(stored: DataFrame | None, new: DataFrame, keys: Sequence[str], layout: Sequence[str]) -> DataFrame:
    """Keys of the file with their row as it would be stored (``_s``) and the key's stored
    rows (``old``, empty if none)."""
    found = new.select(KEY, "_clean", "_copies", F.when(F.col("_copies") > 0, F.struct(*layout)).alias("_s"))
    kind = found.schema["_s"].dataType.simpleString()
    if stored is None:
        return found.withColumn("old", F.array().cast(f"array<{kind}>"))
    by_key = stored.groupBy(key_struct(keys).alias(KEY)).agg(F.collect_list(F.struct(*layout)).alias("old"))
    return found.join(by_key, KEY, "full").withColumn("old", F.coalesce("old", F.array().cast(by_key.schema["old"].dataType)))


def _same_values(a: Column, b: Column, tracked: Sequence[str]) -> Column:
    same = F.lit(True)
    for c in tracked:
        same = same & a[c].eqNullSafe(b[c])
    return same


def _result(joined: DataFrame, outcome: Column, new: Column) -> DataFrame:
    decided = joined.withColumn("outcome", outcome).withColumn("new", new)
    before = F.when(~F.col("old").eqNullSafe(F.col("new")), F.col("old"))
    return decided.select(KEY, "outcome", F.coalesce("_copies", F.lit(0)).alias("copies"), before.alias("old"), "new")


def scd1_merge(
    source: DataFrame,
    target: DataFrame | None,
    keys: Sequence[str],
    tracked: Sequence[str] | None = None,
    partitions: Sequence[str] = (),
    missing: str = "delete",
    layout: Sequence[str] | None = None,
    protected: DataFrame | None = None,
) -> MergeResult:
    """Type 1 merge of one source file into ``target``.

    Clean source rows replace the stored row of their key.  For a key that is
    ambiguous in the file the stored row is kept, as it is for keys listed in
    ``protected`` (key columns; e.g. keys of lines that could not be parsed).
    With ``missing="delete"`` the other stored keys are dropped; with
    ``missing="keep"`` they stay.
    """
    if missing not in ("delete", "keep"):
        raise ValueError("missing must be 'delete' or 'keep'")
    keys = list(keys)
    check_source_columns(source.columns, keys, partitions, 1)
    tracked = list(tracked) if tracked is not None else tracked_columns(source.columns, keys)
    if layout is None:
        layout = target.columns if target is not None else stored_layout(source.columns, partitions, 1)
    layout = list(layout)

    per_key = rows_by_key(source, keys, protected)
    new = with_digests(per_key.select(KEY, "_clean", "_copies", "_row.*"), keys, tracked)
    joined = _joined(target, new, keys, layout)
    own, mentioned = F.col("_s"), F.col("_copies").isNotNull()
    repeated = F.exists("old", lambda o: _same_values(o, own, tracked))
    outcome = (
        F.when(F.col("_copies") > 0, F.when(~F.col("_clean"), CONFLICTING).when(F.size("old") == 0, NEW)
               .when(repeated, UNCHANGED).otherwise(CHANGED))
        .when(~mentioned & F.lit(missing == "delete"), REMOVED)
    )
    after = F.when(F.col("outcome").isin(NEW, CHANGED, UNCHANGED), F.array(own)) \
        .when(F.col("outcome") == REMOVED, F.slice("old", 1, 0)).otherwise(F.col("old"))
    return MergeResult(_result(joined, outcome, after), None, layout)


def scd2_merge(
    source: DataFrame,
    target: DataFrame | None,
    keys: Sequence[str],
    load_date: _dt.date,
    tracked: Sequence[str] | None = None,
    partitions: Sequence[str] = (),
    layout: Sequence[str] | None = None,
) -> MergeResult:
    """Type 2 merge of one source file into ``target`` on ``load_date``.

    Per clean source row: no open version -> a new open version from the load
    date; an open version with equal tracked values -> kept; different -> the
    open version is closed (``activeflag`` 0, ``end_date`` the day before) and the
    row opens a new version.  Keys with several open versions keep their stored
    rows and ignore the file.  Stored rows of keys absent from the file stay as
    they are.  A load dated before an open version it would close fails the job
    (before anything is published).
    """
    keys = list(keys)
    check_source_columns(source.columns, keys, partitions, 2)
    tracked = list(tracked) if tracked is not None else tracked_columns(source.columns, keys)
    if layout is None:
        layout = target.columns if target is not None else stored_layout(source.columns, partitions, 2)
    layout = list(layout)

    per_key = rows_by_key(source, keys)
    new = with_audit_columns(with_digests(per_key.select(KEY, "_clean", "_copies", "_row.*"), keys, tracked), load_date)
    stored = target.where(is_open()) if target is not None else None
    joined = _joined(stored, new, keys, layout)
    own = F.col("_s")
    outcome = F.when(F.col("_copies") > 0, (
        F.when(~F.col("_clean"), CONFLICTING).when(F.size("old") == 0, NEW).when(F.size("old") > 1, SEVERAL_OPEN)
        .when(F.exists("old", lambda o: _same_values(o, own, tracked)), UNCHANGED).otherwise(CHANGED)))

    def expired(o: Column) -> Column:
        early = F.raise_error(F.lit(f"load dated {load_date} precedes an open version it would close"))
        until = F.when(o["start_date"] > F.lit(load_date), early.cast("date")).otherwise(F.date_sub(F.lit(load_date), 1))
        return o.withField("activeflag", F.lit(0).cast("int")).withField("end_date", until)

    after = F.when(F.col("outcome") == NEW, F.array(own)) \
        .when(F.col("outcome") == CHANGED, F.concat(F.transform("old", expired), F.array(own))).otherwise(F.col("old"))
    closed = target.where(~is_open() | F.col("end_date").isNull()).select(*layout) if target is not None else None
    return MergeResult(_result(joined, outcome, after), closed, layout)
