"""Loading one source file into a dimension table.

:func:`load_file` is the unit of work of a manifest run.  It merges the file with the
stored table as Type 1 or Type 2 and writes the outcome of every key once, to a stage.
The refused rows, the counts per outcome, the partitions that change and the new
contents are all read from there, so the merge itself runs once.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.digest import key_struct
from tidewater.operators import scd
from tidewater.operators.columns import tracked_columns
from tidewater.operators.scd import MergeResult, scd1_merge, scd2_merge
from tidewater.operators.snapshot import KEY
from tidewater.session import mark_done, new_scratch_dir, path_exists, remove_own_dir
from tidewater.sources.tables import Warehouse

log = logging.getLogger(__name__)

TRACKED_PROPERTY = "tidewater.tracked_columns"
#: Half of a stored row are digests in hexadecimal digits, which only entropy coding shortens.
STAGE_COMPRESSION = "zstd"


class RunStopped(RuntimeError):
    """A caller asked the run to stop between staging and publishing."""


class ColumnSetError(ValueError):
    """A file's columns differ (by name) from those of its stored table."""


@dataclass
class StagedLoad:
    """A merge written to a stage, ready to be published; publishing it again gives the
    same table, so a stopped load is finished from its stage.

    The stage holds ``outcomes`` (see :class:`~tidewater.operators.scd.MergeResult`), the ``closed``
    versions that have to be rewritten along with them, and an empty file that says
    whether partitions or the whole table are replaced."""

    warehouse: Warehouse
    schema: str
    table: str
    path: str
    _changing: set[tuple] | None = None

    @property
    def merge(self) -> MergeResult:
        """The staged merge, with the closed versions that share a partition with a change."""
        read = self.warehouse.spark.read
        closed = read.parquet(f"{self.path}/closed") if path_exists(self.warehouse.spark, f"{self.path}/closed/_SUCCESS") else None
        return MergeResult(read.parquet(f"{self.path}/outcomes"), closed, self.warehouse.read(self.schema, self.table).columns)

    def write(self, merge: MergeResult) -> None:
        """Stage the outcomes; nothing is published before :meth:`prepare`."""
        merge.outcomes.write.mode("overwrite").parquet(f"{self.path}/outcomes", compression=STAGE_COMPRESSION)

    def prepare(self, closed: DataFrame | None, whole: bool = False) -> None:
        """Decide what to replace, and stage the closed versions that this rewrites.
        ``whole`` says that nearly all partitions change anyway."""
        wh, names = self.warehouse, (self.schema, self.table)
        wanted = self._changing = wh.partitions_of(*names, self.merge.touched) if wh.partitions(*names) and not whole else None
        if wanted is not None and len(wanted) < len(wh.existing_partitions(*names)):
            chosen = wh.in_partitions(*names, wanted) if wanted else F.lit(False)
            if closed is not None:
                closed.where(chosen).write.mode("overwrite").parquet(f"{self.path}/closed", compression=STAGE_COMPRESSION)
            if wh.partitions_of(*names, self.merge.table.where(chosen)) == wanted:
                mark_done(wh.spark, f"{self.path}/partitions.ok")
                return
        # Every partition changes, or one loses its last row, which only this removes.
        if closed is not None:
            closed.write.mode("overwrite").parquet(f"{self.path}/closed", compression=STAGE_COMPRESSION)
        mark_done(wh.spark, f"{self.path}/table.ok")

    @property
    def ready(self) -> bool:
        return any(path_exists(self.warehouse.spark, f"{self.path}/{kind}.ok") for kind in ("partitions", "table"))

    def publish(self) -> None:
        """Replace the table, or the partitions that the load changes."""
        wh, names, staged = self.warehouse, (self.schema, self.table), self.merge
        if path_exists(wh.spark, f"{self.path}/table.ok"):
            wh.overwrite(*names, staged.table)
        elif wanted := wh.partitions_of(*names, staged.touched) if self._changing is None else self._changing:
            wh.overwrite_partitions(*names, staged.table.where(wh.in_partitions(*names, wanted)))

    def counts(self) -> dict[str, int]:
        """Rows of the file by outcome (``repeated`` ones are further copies of an accepted
        row), and the stored rows that were ``removed``."""
        accepted = F.col("outcome").isin(scd.NEW, scd.CHANGED, scd.UNCHANGED)
        row = self.merge.outcomes.agg(
            F.coalesce(F.sum(F.when(accepted, F.col("copies") - 1)), F.lit(0)).alias("repeated"),
            *[F.count(F.when(F.col("outcome") == o, 1)).alias(o) for o in (scd.NEW, scd.CHANGED, scd.UNCHANGED)],
            F.coalesce(F.sum(F.when(F.col("outcome") == scd.REMOVED, F.size("old"))), F.lit(0)).alias("removed")).first()
        return row.asDict()


def quarantined_rows(source: DataFrame, keys: Sequence[str], merge: MergeResult) -> DataFrame:
    """Source rows of keys the merge did not load, with the reason."""
    refused = merge.outcomes.where(F.col("outcome").isin(scd.CONFLICTING, scd.SEVERAL_OPEN)).select(KEY, F.col("outcome").alias("reason"))
    return source.withColumn(KEY, key_struct(keys)).join(refused, KEY).drop(KEY)


def load_file(
    warehouse: Warehouse,
    schema: str,
    table: str,
    source: DataFrame,
    scd_type: int,
    keys: Sequence[str],
    partitions: Sequence[str] = (),
    load_date: _dt.date | None = None,
    missing: str = "delete",
    stage: str | None = None,
    on_quarantine=None,
    protected: DataFrame | None = None,
    after_stage=None,
) -> StagedLoad:
    """Merge one source file into ``schema.table`` and publish the result.

    Tracked columns are hashed in the order of the first file loaded into the
    table, which is kept as a table property; later files are matched by name.
    ``on_quarantine`` receives the refused source rows before the table is
    replaced.  ``stage`` names a durable staging folder that is kept after publishing,
    so an interrupted run can redo the publish and its counts can be read; without it
    the stage is removed.  Type 2 and delta loads rewrite only the partitions they change.
    """
    keys = list(keys)
    partitions = list(partitions)
    target = warehouse.read_if_exists(schema, table)
    if target is not None:
        props = warehouse.properties(schema, table)
        tracked = [c for c in props.get(TRACKED_PROPERTY, "").split(",") if c] or tracked_columns(
            [c for c in target.columns if c not in ("primarykey", "recordhash", "activeflag", "start_date", "end_date")],
            keys)
        stored = set(keys) | set(tracked)
        if set(source.columns) != stored:
            raise ColumnSetError(
                f"{schema}.{table}: file columns {sorted(source.columns)} differ from stored {sorted(stored)}")
        source = source.select(*keys, *tracked)
    else:
        tracked = tracked_columns(source.columns, keys)
    if scd_type == 1:
        merge = scd1_merge(source, target, keys, tracked, partitions, missing=missing, protected=protected)
    elif scd_type == 2:
        if load_date is None:
            raise ValueError("a Type 2 load needs a load date")
        merge = scd2_merge(source, target, keys, load_date, tracked, partitions)
    else:
        raise ValueError(f"unknown scd_type {scd_type!r}")
    if target is None:
        warehouse.create(schema, table, merge.current.schema, partitions, properties={TRACKED_PROPERTY: ",".join(tracked)})
    staged = StagedLoad(warehouse, schema, table, stage or new_scratch_dir(warehouse.spark, "stage"))
    staged.write(merge)
    if on_quarantine is not None:
        on_quarantine(quarantined_rows(source, keys, staged.merge))
    # A snapshot replaces a Type 1 table; the other loads change what they mention.
    staged.prepare(merge.closed, whole=target is None or (scd_type == 1 and missing == "delete"))
    if after_stage is not None and after_stage():
        raise RunStopped(f"stopped after staging {schema}.{table}")
    staged.publish()
    if stage is None:
        remove_own_dir(warehouse.spark, staged.path)
    log.info("loaded %s.%s (type %s)", schema, table, scd_type)
    return staged
