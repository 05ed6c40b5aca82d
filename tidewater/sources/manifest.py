"""Load manifests: which file goes to which table, and how.

A manifest row names a file (exact base name), its SCD type, target
``schema.target_table``, comma-separated key and partition column lists and an
optional delimiter.  When a name is listed more than once the row with the lowest
``file_id`` wins.  Everything here is metadata sized (one row per file) and stays
a DataFrame until a loader needs the specs of the files it is about to load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.delimited import read_delimited

MANIFEST_TYPES = {
    "file_id": "bigint", "file_name": "string", "scd_type": "int", "schema": "string", "target_table": "string",
    "primary_key": "string", "partition_column": "string", "delimiter": "string",
}

_TRIM = r"(?U)^\s+|\s+$"


def column_list(col: Column) -> Column:
    """Comma-separated list -> array of trimmed, non-empty items (NULL -> [])."""
    items = F.transform(F.split(F.coalesce(col, F.lit("")), ","), lambda x: F.regexp_replace(x, _TRIM, ""))
    return F.filter(items, lambda x: x != "")


def base_name(path: Column) -> Column:
    """Text of a path after its last ``/``."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """A manifest kept as a CSV file with a header, with typed columns.

    ``delimiter`` may be missing; ``\\t`` written out stands for a tab.  A
    ``file_id`` or ``scd_type`` that is no number is NULL, which the checks report."""
    raw = read_delimited(spark, path)
    if "delimiter" not in raw.columns:
        raw = raw.withColumn("delimiter", F.lit(None).cast("string"))
    typed = raw.select(*[F.col(c).try_cast(t).alias(c) for c, t in MANIFEST_TYPES.items()])
    return typed.withColumn("delimiter", F.when(F.col("delimiter") == r"\t", "\t").otherwise(F.col("delimiter")))


def load_specs(manifest: DataFrame) -> DataFrame:
    """One spec per file name (lowest file_id wins), lists split and trimmed."""
    winner = manifest.groupBy("file_name").agg(F.min(F.struct(
        "file_id", "scd_type", "schema", "target_table", "primary_key", "partition_column", "delimiter")).alias("m"))
    return winner.select(
        "file_name", "m.file_id", "m.scd_type",
        F.concat_ws(".", "m.schema", "m.target_table").alias("target"),
        F.col("m.schema").alias("schema"), F.col("m.target_table").alias("target_table"),
        column_list(F.col("m.primary_key")).alias("key_columns"),
        column_list(F.col("m.partition_column")).alias("partition_columns"),
        F.coalesce(F.col("m.delimiter"), F.lit(",")).alias("delimiter"),
    )


def route_arrivals(arrivals: DataFrame, manifest: DataFrame) -> DataFrame:
    """Each arrival with the spec of its base name, or status ``unlisted``."""
    specs = load_specs(manifest)
    routed = arrivals.withColumn("file_name", base_name(F.col("path"))).join(specs, "file_name", "left")
    empty = F.array().cast("array<string>")
    listed = F.col("file_id").isNotNull()
    return routed.select(
        "arrival_id", "file_name", "file_id", F.col("scd_type").cast("int").alias("scd_type"), "target",
        F.when(listed, F.col("key_columns")).otherwise(empty).alias("key_columns"),
        F.when(listed, F.col("partition_columns")).otherwise(empty).alias("partition_columns"),
        F.when(listed, F.col("delimiter")).alias("delimiter"),
        F.when(listed, F.lit("routed")).otherwise(F.lit("unlisted")).alias("status"),
        "path", "arrived_at", "business_date", "schema", "target_table",
    )


def manifest_problems(manifest: DataFrame) -> DataFrame:
    """One row per manifest row and problem: ``invalid_scd_type``, ``shadowed``,
    ``padded_list``, ``empty_key``, ``key_is_partition``."""
    first = manifest.groupBy("file_name").agg(F.min("file_id").alias("_first"))
    raw_items = F.concat(F.split(F.coalesce("primary_key", F.lit("")), ","),
                         F.split(F.coalesce("partition_column", F.lit("")), ","))
    padded = F.exists(raw_items, lambda x: (x != F.regexp_replace(x, _TRIM, "")) & (F.regexp_replace(x, _TRIM, "") != ""))
    keys = column_list(F.col("primary_key"))
    parts = column_list(F.col("partition_column"))
    m = manifest.join(first, "file_name")
    problems = F.array_compact(F.array(
        F.when(F.col("scd_type").isNull() | ~F.col("scd_type").isin(1, 2), F.lit("invalid_scd_type")),
        F.when(F.col("file_id") > F.col("_first"), F.lit("shadowed")),
        F.when(padded, F.lit("padded_list")),
        F.when(F.size(keys) == 0, F.lit("empty_key")),
        F.when(F.size(F.array_intersect(keys, parts)) > 0, F.lit("key_is_partition")),
    ))
    return m.select("file_id", "file_name", F.explode(problems).alias("problem"))


@dataclass
class LoadSpec:
    """The spec of one arriving file, as the loader uses it."""

    arrival_id: int
    file_name: str
    scd_type: int | None
    schema: str
    table: str
    keys: list[str]
    partitions: list[str]
    delimiter: str
    business_date: object
    path: str | None = None

    @property
    def target(self) -> str:
        return f"{self.schema}.{self.table}"


class ManifestError(ValueError):
    """The specs of the arriving files cannot be loaded."""


def specs_for_run(routed: DataFrame) -> tuple[list[LoadSpec], list]:
    """Collect the routed arrivals in load order (``arrived_at``, ``arrival_id``)
    and validate them before anything is written.  Returns the specs and the
    unlisted arrivals.  Only one row per arriving file reaches the driver."""
    rows = routed.orderBy("arrived_at", "arrival_id").collect()
    specs, unlisted, bad = [], [], []
    for r in rows:
        if r.status != "routed":
            unlisted.append(r)
            continue
        if r.scd_type not in (1, 2):
            bad.append(f"{r.file_name}: scd_type {r.scd_type!r}")
        if not r.key_columns:
            bad.append(f"{r.file_name}: no key columns")
        specs.append(LoadSpec(r.arrival_id, r.file_name, r.scd_type, r.schema, r.target_table,
                              list(r.key_columns), list(r.partition_columns), r.delimiter, r.business_date, r.path))
    if bad:
        raise ManifestError("invalid load specs: " + "; ".join(bad))
    return specs, unlisted
