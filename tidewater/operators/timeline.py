"""Type 2 history as the fold of dated files, and files spliced into it or taken out.

Each file says something about a key at its date: a clean row sets the key's values, a
key whose rows differ is set aside (what is stored stays), and a full snapshot that
lacks the key closes it.  A delta file says nothing about keys it lacks.  The history of
a key is the sequence of its states over time, with equal neighbours joined.

That makes files interchangeable with the order in which they arrive.  A late file, or
the removal of a file, changes only what is known from its date on: the version that
was open then and the files dated later determine the rest.  :func:`spliced` recomputes
exactly these tails, for the keys the file concerns; older versions are not touched.

Windows are partitioned by key and hold at most one row per file and key.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.digest import HIGH_DATE, key_struct
from tidewater.operators.columns import with_digests
from tidewater.operators.snapshot import KEY

_FILE_TABLE = "file_name string, seq int, load_date date, close_seq int, close_date date"


@dataclass(frozen=True)
class DatedFile:
    """A source file, the date it takes effect, and whether it closes the keys it lacks."""

    name: str
    load_date: _dt.date
    closes_missing: bool = False


def in_date_order(files: Iterable[DatedFile]) -> list[DatedFile]:
    return sorted(files, key=lambda f: (f.load_date, f.name))


def file_table(spark: SparkSession, files: Sequence[DatedFile]) -> DataFrame:
    """Position and date of each file in load order, and of the next file that closes
    missing keys.  One small row per file, so joins with it are broadcast."""
    rows, closing = [], (None, None)
    for seq in range(len(files) - 1, -1, -1):
        rows.append((files[seq].name, seq, files[seq].load_date, *closing))
        if files[seq].closes_missing:
            closing = (seq, files[seq].load_date)
    return spark.createDataFrame(rows, _FILE_TABLE)


def appearances(rows: DataFrame, files: DataFrame, keys: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """One row per key and file: ``says`` whether the file sets the key's ``state`` (a
    struct of the tracked values).  Ambiguous keys appear without saying anything.

    ``rows`` holds the rows of all files with their ``file_name``; rows of files that are
    not in ``files`` are left out."""
    values = F.struct(*tracked)
    found = (rows.join(files, "file_name")
             .select("seq", "load_date", "close_seq", "close_date", key_struct(keys).alias(KEY), values.alias("_v"))
             .groupBy(KEY, "seq", "load_date", "close_seq", "close_date")
             .agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi")))
    clean = F.col("_lo") == F.col("_hi")
    return found.select(KEY, "seq", "load_date", "close_seq", "close_date", clean.alias("says"), F.when(clean, F.col("_lo")).alias("state"))


def set_aside(rows: DataFrame, files: DataFrame, keys: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """The rows of keys that are ambiguous in their file."""
    values = F.struct(*tracked)
    listed = rows.join(files.select("file_name"), "file_name").withColumn(KEY, key_struct(keys))
    unclear = listed.groupBy("file_name", KEY).agg(F.min(values).alias("_lo"), F.max(values).alias("_hi")).where("_lo != _hi")
    return listed.join(unclear.select("file_name", KEY), ["file_name", KEY], "left_semi").drop(KEY)


def versions(found: DataFrame, keys: Sequence[str], tracked: Sequence[str], layout: Sequence[str]) -> DataFrame:
    """The versions that a key's appearances add up to."""
    by_key = Window.partitionBy(KEY).orderBy("seq")
    # A closing file between two appearances closes the key; further ones change nothing.
    following = F.lead("seq").over(by_key)
    closed = F.col("close_seq").isNotNull() & (following.isNull() | (F.col("close_seq") < following))
    kind = found.schema["state"].dataType
    events = found.withColumn("_closed", closed).select(KEY, F.explode(F.array_compact(F.array(
        F.when(F.col("says"), F.struct("seq", F.col("load_date").alias("day"), "state")),
        F.when(F.col("_closed"), F.struct(F.col("close_seq").alias("seq"), F.col("close_date").alias("day"), F.lit(None).cast(kind).alias("state")))))).alias("e"))
    events = events.select(KEY, "e.*")
    changes = events.withColumn("_before", F.lag("state").over(by_key)).where(~F.col("state").eqNullSafe(F.col("_before")))
    ends = F.coalesce(F.date_sub(F.lead("day").over(by_key), 1), F.lit(HIGH_DATE))
    found = changes.withColumn("end_date", ends).where("state is not null")
    open_now = F.col("end_date") == F.lit(HIGH_DATE)
    out = found.select(*[F.col(f"{KEY}.{k}").alias(k) for k in keys], *[F.col(f"state.{c}").alias(c) for c in tracked],
                       F.col("day").alias("start_date"), "end_date", F.when(open_now, 1).otherwise(0).cast("int").alias("activeflag"))
    return with_digests(out, keys, tracked).select(*layout)


@dataclass
class Splice:
    """``table``: the complete new history.  ``touched``: the versions that came or went."""

    table: DataFrame
    touched: DataFrame


def spliced(stored: DataFrame, rows: DataFrame, files: Sequence[DatedFile], name: str, keys: Sequence[str],
            tracked: Sequence[str], withdraw: bool = False) -> Splice:
    """History after file ``name`` is merged at its own date, or taken out of it.

    ``stored`` is the history of ``files`` loaded in date order, without ``name`` (or with it,
    to withdraw it; merging a file a second time changes nothing).  ``files`` lists all
    files, ``name`` included, and ``rows`` holds their rows; only those of ``name`` and of later
    files are read.
    """
    spark, layout = stored.sparkSession, stored.columns
    order = in_date_order(files)
    at = next(i for i, f in enumerate(order) if f.name == name)
    day, before = order[at].load_date, F.date_sub(F.lit(order[at].load_date), 1)
    listed = file_table(spark, order)
    own = appearances(rows.where(F.col("file_name") == name), listed, keys, tracked)

    # What the file concerns: its own keys, and the keys it closes because it lacks them.
    lacked = stored.where((F.col("start_date") < F.lit(day)) & (F.col("end_date") >= (before if withdraw else F.lit(day))))
    lacked = lacked.select(key_struct(keys).alias(KEY)).distinct().join(own, KEY, "left_anti")
    if not order[at].closes_missing:
        lacked = lacked.where("false")
    elif withdraw:
        gone = stored.where(F.col("end_date") == before).select(key_struct(keys).alias(KEY))
        lacked = lacked.join(gone, KEY, "left_semi")
    here = spark.createDataFrame([(at, day)], "seq int, load_date date").join(listed.select("seq", "close_seq", "close_date"), "seq")
    kind = own.schema["state"].dataType
    absent = lacked.join(F.broadcast(here)).select(
        KEY, "seq", "load_date", "close_seq", "close_date", F.lit(True).alias("says"), F.lit(None).cast(kind).alias("state"))
    now = own.unionByName(absent)
    if withdraw:
        now = now.withColumn("says", F.lit(False))
    now = now.checkpoint()

    concerned = now.select(KEY)
    tail = stored.where(F.col("end_date") >= before).withColumn(KEY, key_struct(keys))
    replaced = tail.join(concerned, KEY, "left_semi")
    none = F.lit(None).cast("int"), F.lit(None).cast("date")
    until = replaced.where(F.col("start_date") < F.lit(day)).select(
        KEY, F.lit(-1).alias("seq"), F.col("start_date").alias("load_date"), none[0].alias("close_seq"), none[1].alias("close_date"),
        F.lit(True).alias("says"), F.struct(*tracked).alias("state"))
    after = [f.name for f in order[at + 1 :]]
    later = appearances(rows.where(F.col("file_name").isin(after)), listed, keys, tracked).join(concerned, KEY, "left_semi")
    new = versions(until.unionByName(now).unionByName(later), keys, tracked, layout).checkpoint()

    kept = stored.where(F.col("end_date") < before).unionByName(tail.join(concerned, KEY, "left_anti").drop(KEY))
    both = replaced.select(F.struct(*layout).alias("v"), F.lit(1).alias("n")).unionByName(new.select(F.struct(*layout).alias("v"), F.lit(-1).alias("n")))
    touched = both.groupBy("v").agg(F.sum("n").alias("n")).where("n != 0").select("v.*")
    return Splice(kept.unionByName(new), touched)
