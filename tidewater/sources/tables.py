"""Parquet tables in the Spark catalog: create, read, append, replace.

A :class:`Warehouse` maps logical ``schema.table`` names onto catalog tables.  With
a ``prefix`` the databases become ``<prefix><schema>``, so independent runs (tests,
backfills, dry runs) can use the production names side by side in one session.

Replacing a table that the new contents were computed from cannot be done in
place: Spark refuses a static overwrite of a table being read, and a path
overwrite deletes the input before reading it.  :meth:`Warehouse.replace` therefore
writes the new contents to a staging folder first, reads them back with the
table's schema, and then overwrites the table statically, which also removes
partitions that became empty.  The stage is kept until the overwrite succeeded,
so a failed publish can be redone from it.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import new_scratch_dir, remove_own_dir


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@contextlib.contextmanager
def session_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a session option for the duration of a block and restore it."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


class Warehouse:
    """Catalog tables stored as Parquet below ``root`` (or the session warehouse)."""

    def __init__(self, spark: SparkSession, root: str | None = None, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.prefix = prefix
        self._meta: dict[tuple[str, str], tuple[T.StructType, list[str]]] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Warehouse":
        """A private warehouse in the session's scratch folder, for one run."""
        root = new_scratch_dir(spark, label)
        prefix = root.rsplit("/", 1)[-1].replace("-", "_") + "_"
        return cls(spark, root=root, prefix=prefix)

    # -- names -------------------------------------------------------------
    def database(self, schema: str) -> str:
        return f"{self.prefix}{schema}"

    def ident(self, schema: str, table: str) -> str:
        return f"{quote(self.database(schema))}.{quote(table)}"

    def ensure_database(self, schema: str) -> None:
        """``CREATE DATABASE IF NOT EXISTS``, located below the root if one is set."""
        loc = f" LOCATION '{self.root}/{self.database(schema)}.db'" if self.root else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(self.database(schema))}{loc}")

    def exists(self, schema: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.ident(schema, table))

    def read(self, schema: str, table: str) -> DataFrame:
        return self.spark.table(self.ident(schema, table))

    def read_if_exists(self, schema: str, table: str) -> DataFrame | None:
        """The stored table, or ``None`` when it does not exist yet (a first load)."""
        return self.read(schema, table) if self.exists(schema, table) else None

    # -- DDL ---------------------------------------------------------------
    def create(
        self,
        schema: str,
        table: str,
        columns: T.StructType,
        partitions: Sequence[str] = (),
        location: str | None = None,
        properties: dict[str, str] | None = None,
    ) -> bool:
        """Create an empty Parquet table unless it exists; True if created.

        Partition columns keep their declared types and go last.  With a
        ``location`` the table is external: dropping it leaves its files, and files
        already there in the partition layout become its rows.
        """
        self.ensure_database(schema)
        if self.exists(schema, table):
            return False
        fields = [f for f in columns.fields if f.name not in partitions] + [
            columns[p] for p in partitions
        ]
        cols = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in fields)
        ddl = f"CREATE TABLE IF NOT EXISTS {self.ident(schema, table)} ({cols}) USING parquet"
        if partitions:
            ddl += " PARTITIONED BY (" + ", ".join(quote(p) for p in partitions) + ")"
        if location:
            ddl += f" LOCATION '{location}'"
        if properties:
            props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
            ddl += f" TBLPROPERTIES ({props})"
        self.spark.sql(ddl)
        if location and partitions:
            # Register partition folders already present at the location.
            self.spark.sql(f"ALTER TABLE {self.ident(schema, table)} RECOVER PARTITIONS")
        return True

    def properties(self, schema: str, table: str) -> dict[str, str]:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.ident(schema, table)}").collect()
        return {r["key"]: r["value"] for r in rows}

    def _metadata(self, schema: str, table: str) -> tuple[T.StructType, list[str]]:
        """Stored schema and partition columns (looked up once per table)."""
        key = (schema, table)
        if key not in self._meta:
            cols = self.spark.catalog.listColumns(self.ident(schema, table))
            self._meta[key] = (self.read(schema, table).schema, [c.name for c in cols if c.isPartition])
        return self._meta[key]

    def partitions(self, schema: str, table: str) -> list[str]:
        return list(self._metadata(schema, table)[1])

    def describe(self, schema: str, table: str) -> DataFrame:
        """One row per stored column: ordinal, name, Spark type name, partition flag."""
        cols = self.spark.catalog.listColumns(self.ident(schema, table))
        rows = [(i + 1, c.name, c.dataType, bool(c.isPartition)) for i, c in enumerate(cols)]
        return self.spark.createDataFrame(
            rows, "ordinal int, col_name string, data_type string, is_partition boolean"
        )

    # -- writes ------------------------------------------------------------
    def _conform(self, schema: str, table: str, df: DataFrame) -> DataFrame:
        target, parts = self._metadata(schema, table)
        out = df.select(*[F.col(quote(f.name)).cast(f.dataType).alias(f.name) for f in target.fields])
        if parts:
            # One writer per partition value (split further by AQE when skewed):
            # few, large files instead of one file per task and partition.
            out = out.hint("rebalance", *parts)
        return out

    def append(self, schema: str, table: str, df: DataFrame) -> None:
        """Insert rows; existing rows and partitions stay."""
        self._conform(schema, table, df).write.insertInto(self.ident(schema, table))

    def overwrite_partitions(self, schema: str, table: str, df: DataFrame) -> None:
        """Replace the partitions that ``df`` has rows for; the others survive.

        ``df`` must not be computed from the same table (use :meth:`replace`)."""
        # The batches of a stream have a session, and settings, of their own.
        with session_conf(df.sparkSession, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
            self._conform(schema, table, df).write.insertInto(self.ident(schema, table), overwrite=True)

    def write_stage(self, schema: str, table: str, df: DataFrame, stage: str | None = None) -> str:
        """Write the complete new contents of a table to a staging folder."""
        stage = stage or new_scratch_dir(self.spark, "stage")
        target = self._metadata(schema, table)[0]
        df.select(*[F.col(quote(f.name)).cast(f.dataType).alias(f.name) for f in target.fields]) \
            .write.mode("overwrite").parquet(stage)
        return stage

    def publish_stage(self, schema: str, table: str, stage: str) -> None:
        """Overwrite the whole table with staged contents."""
        self.overwrite(schema, table, self.spark.read.schema(self._metadata(schema, table)[0]).parquet(stage))

    def existing_partitions(self, schema: str, table: str) -> list[tuple]:
        """Partition values present in the table (catalog metadata)."""
        parts = self.partitions(schema, table)
        if not parts:
            return []
        rows = self.spark.sql(f"SHOW PARTITIONS {self.ident(schema, table)}").collect()
        out = []
        for r in rows:
            vals = dict(kv.split("=", 1) for kv in r.partition.split("/"))
            out.append(tuple(vals.get(p) for p in parts))
        return out

    def in_partitions(self, schema: str, table: str, wanted: Iterable[tuple]) -> Column:
        """Whether a row lies in one of the given partitions.  Spark pushes this into scans."""
        target, parts = self._metadata(schema, table)
        values = [F.struct(*[F.lit(v).cast(target[p].dataType).alias(p) for p, v in zip(parts, w)]) for w in wanted]
        return F.struct(*[F.col(quote(p)) for p in parts]).isin(*values)

    def partitions_of(self, schema: str, table: str, df: DataFrame) -> set[tuple]:
        """The partitions that rows of ``df`` lie in (collected: one value per partition)."""
        return {tuple(r) for r in df.select(*[F.col(quote(p)) for p in self.partitions(schema, table)]).distinct().collect()}

    def overwrite(self, schema: str, table: str, df: DataFrame) -> None:
        """Replace all rows (static mode, so that partitions without rows disappear).

        ``df`` must not be computed from the same table (use :meth:`replace`)."""
        with session_conf(df.sparkSession, "spark.sql.sources.partitionOverwriteMode", "static"):
            self._conform(schema, table, df).write.insertInto(self.ident(schema, table), overwrite=True)

    def replace_partitions(self, schema: str, table: str, df: DataFrame, touched: DataFrame) -> None:
        """Publish the new contents ``df`` of a table, rewriting only the partitions that
        ``touched`` (rows that came or went) has rows in.

        ``df`` may read the table: the rows of those partitions are staged first.  The
        partition filter reaches the scan of the stored rows, so other partitions are neither
        read nor written.  A partition left without rows makes it a replacement of the
        whole table, since a partition overwrite cannot remove it."""
        if self.partitions(schema, table):
            wanted = self.partitions_of(schema, table, touched)
            if not wanted:
                return
            stage = self.write_stage(schema, table, df.where(self.in_partitions(schema, table, wanted)))
            staged = self.spark.read.schema(self._metadata(schema, table)[0]).parquet(stage)
            whole = self.partitions_of(schema, table, staged) == wanted
            if whole:
                self.overwrite_partitions(schema, table, staged)
            remove_own_dir(self.spark, stage)
            if whole:
                return
        self.replace(schema, table, df)

    def replace(self, schema: str, table: str, df: DataFrame) -> None:
        """Replace all rows, even when ``df`` reads the table itself (staged)."""
        stage = self.write_stage(schema, table, df)
        self.publish_stage(schema, table, stage)
        remove_own_dir(self.spark, stage)

    def save(self, schema: str, table: str, df: DataFrame, partitions: Sequence[str] = (),
             properties: dict[str, str] | None = None) -> None:
        """Create the table shaped like ``df`` if needed, then replace its rows.  A new
        table is written directly: nothing can be reading it."""
        if self.create(schema, table, df.schema, partitions, properties=properties):
            self.append(schema, table, df)
        else:
            self.replace(schema, table, df)


__all__ = ["Warehouse", "session_conf", "quote"]
