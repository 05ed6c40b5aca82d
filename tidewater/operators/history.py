"""Queries over stored Type 2 history, and rebuilding history from snapshots.

Windows here are partitioned by the business key and only ever see that key's
versions; each load adds at most one version per key, so a window group is
bounded by the number of loads, not by the data volume.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.digest import HIGH_DATE, key_struct
from tidewater.operators.columns import with_digests

_EPOCH = _dt.date(1970, 1, 1)


def _open() -> Column:
    return F.col("end_date") == F.lit(HIGH_DATE)


def integrity_problems(history: DataFrame, key: str = "id") -> DataFrame:
    """Per key and broken rule, one row: ``multiple_open``, ``no_open``,
    ``flag_mismatch``, ``empty_interval`` (ends before it starts), ``overlap``
    (two non-empty versions share a day) and ``gap`` (a non-empty version starts
    more than a day after the previous one, by start date, ends).  ``n_versions``
    counts the stored rows of the key."""
    empty = F.col("end_date") < F.col("start_date")
    w = Window.partitionBy(key).orderBy("start_date", "end_date")
    ordered = (
        history.where(~empty)
        .withColumn("_prev_end", F.lag("end_date").over(w))
        .withColumn("_max_end", F.max("end_date").over(w.rowsBetween(Window.unboundedPreceding, -1)))
        .groupBy(key)
        .agg(
            F.max(F.col("start_date") <= F.col("_max_end")).alias("_overlap"),
            F.max(F.col("start_date") > F.date_add(F.col("_prev_end"), 1)).alias("_gap"),
        )
    )
    flags = history.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.count(F.when(_open(), 1)).alias("_n_open"),
        F.max(((F.col("activeflag") == 1) != _open())).alias("_flag"),
        F.max(empty).alias("_empty"),
    )
    joined = flags.join(ordered, key, "left")
    problems = F.array_compact(F.array(
        F.when(F.col("_n_open") >= 2, F.lit("multiple_open")),
        F.when(F.col("_n_open") == 0, F.lit("no_open")),
        F.when(F.col("_flag"), F.lit("flag_mismatch")),
        F.when(F.col("_empty"), F.lit("empty_interval")),
        F.when(F.col("_overlap"), F.lit("overlap")),
        F.when(F.col("_gap"), F.lit("gap")),
    ))
    return joined.select(key, F.explode(problems).alias("problem"), "n_versions")


def valid_on(history: DataFrame, day: _dt.date) -> DataFrame:
    """Versions valid on ``day`` (both ends inclusive); ``activeflag`` is ignored."""
    d = F.lit(day)
    return history.where((F.col("start_date") <= d) & (d <= F.col("end_date")))


def _latest_first(start: Column, tiebreak: Column) -> Column:
    """Sort key whose minimum is the latest start, ties by smallest tiebreak."""
    return F.struct((-F.datediff(start, F.lit(_EPOCH))).alias("_neg_start"), tiebreak.alias("_tie"))


def current_versions(history: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Per key with an open version, the open version with the latest start date
    (ties: smallest ``recordhash``).  A partial aggregation, not a window."""
    picked = (
        history.where(_open())
        .groupBy(key)
        .agg(F.min(F.struct(_latest_first(F.col("start_date"), F.col("recordhash")).alias("_o"),
                            *[F.col(c) for c in columns if c != key])).alias("_v"))
    )
    return picked.select(key, *[F.col(f"_v.{c}").alias(c) for c in columns if c != key])


def attach_version_as_of(
    events: DataFrame,
    history: DataFrame,
    event_key: str,
    event_day: Column,
    key: str,
    columns: Sequence[str],
) -> DataFrame:
    """Attach to every event the version of its key valid on the event's day.

    The chosen version has the latest start date, ties by smallest ``recordhash``.
    History is first folded to one row per key holding its versions (bounded by
    the number of loads); events then join it on the key alone, and the version is
    picked inside each row, so events are shuffled once and never regrouped.
    The join compares the key inside a struct, which gives the folded history an
    exchange of its own: adaptive execution can then split a very frequent key, which
    it cannot do next to an aggregation already partitioned on the join key.
    Adds ``_version`` (struct with ``start_date`` and ``columns``; NULL if none).
    """
    fields = [F.col(c) for c in columns]
    # Structs of NULL are equal; events without a key must not find a version.
    folded = history.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_hk")).agg(
        F.collect_list(F.struct(
            _latest_first(F.col("start_date"), F.col("recordhash")).alias("_o"),
            F.col("start_date"), F.col("end_date"), *fields)).alias("_versions"))
    joined = events.withColumn("_day", event_day).join(
        folded, F.struct(events[event_key].alias("k")) == F.struct(folded["_hk"].alias("k")), "left")
    valid = F.filter(F.col("_versions"), lambda v: (v["start_date"] <= F.col("_day")) & (F.col("_day") <= v["end_date"]))
    return joined.withColumn("_version", F.array_min(valid)).drop("_hk", "_versions", "_day")


def change_log(history: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """Per key, one row per consecutive pair of versions (by start date, end
    date, recordhash): the two start dates and the tracked columns that differ."""
    w = Window.partitionBy(key).orderBy("start_date", "end_date", "recordhash")
    prev = {c: F.lag(c).over(w) for c in tracked}
    with_prev = history.select(
        key, "start_date",
        F.lag("start_date").over(w).alias("from_start_date"),
        F.row_number().over(w).alias("_n"),
        *[F.col(c).alias(f"_cur_{c}") for c in tracked],
        *[prev[c].alias(f"_prev_{c}") for c in tracked],
    )
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"_cur_{c}").eqNullSafe(F.col(f"_prev_{c}")), F.lit(c)) for c in tracked]))
    return with_prev.where(F.col("_n") > 1).select(
        key, "from_start_date", F.col("start_date").alias("to_start_date"), changed.alias("changed"))


def rebuild_history(
    snapshots: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    layout: Sequence[str],
    close_missing: bool = False,
) -> DataFrame:
    """Type 2 history of a sequence of full snapshots, computed in one pass.

    ``snapshots`` holds every snapshot's rows with ``seq`` (1, 2, ... in load
    order), ``load_date`` and the data columns.  Within a snapshot identical rows
    count once and keys with differing rows are left out.  The result equals
    merging the snapshots one by one into an empty table: a key opens a version
    when first seen or when its tracked values differ from its open version, and
    the previous version closes the day before.  With ``close_missing`` a key
    absent from a snapshot has its open version closed the day before that
    snapshot, and a returning key opens a new version.

    One shuffle by key; each window group is one key's appearances, at most one
    per snapshot.
    """
    keys = list(keys)
    tracked = list(tracked)
    data = keys + tracked
    per_file = (
        snapshots.select("seq", "load_date", key_struct(keys).alias("_k"), F.struct(*data).alias("_row"))
        .groupBy("_k", "seq", "load_date")
        .agg(F.min("_row").alias("_lo"), F.max("_row").alias("_hi"))
        .select("_k", "seq", "load_date", (F.col("_lo") == F.col("_hi")).alias("_clean"), F.col("_lo").alias("_row"))
    )
    by_key = Window.partitionBy("_k").orderBy("seq")
    if close_missing:
        seq_dates = snapshots.select("seq", "load_date").distinct()
        per_file = (
            per_file.withColumn("_gap", F.coalesce(F.col("seq") - F.lag("seq").over(by_key) > 1, F.lit(True)))
            .withColumn("_seg", F.sum(F.col("_gap").cast("int")).over(by_key))
            .withColumn("_seg_last", F.max("seq").over(Window.partitionBy("_k", "_seg")))
        )
    else:
        per_file = per_file.withColumn("_seg", F.lit(0)).withColumn("_seg_last", F.lit(None).cast("int"))
    clean = per_file.where("_clean")
    by_seg = Window.partitionBy("_k", "_seg").orderBy("seq")
    values = F.struct(*[F.col(f"_row.{c}") for c in tracked])
    starts = (
        clean.withColumn("_prev", F.lag(values).over(by_seg))
        .where(F.col("_prev").isNull() | (F.col("_prev") != values))
        .withColumn("_next_start", F.lead("load_date").over(by_seg))
    )
    if close_missing:
        after = seq_dates.select((F.col("seq") - 1).alias("_seg_last"), F.col("load_date").alias("_gone_date"))
        # One row per snapshot: the date on which a key missing after its
        # segment's last appearance is closed.
        starts = starts.join(after, "_seg_last", "left")
        end = F.coalesce(F.date_sub("_next_start", 1), F.date_sub("_gone_date", 1), F.lit(HIGH_DATE))
    else:
        end = F.coalesce(F.date_sub("_next_start", 1), F.lit(HIGH_DATE))
    versions = starts.select(
        "_row.*",
        F.col("load_date").alias("start_date"),
        end.alias("end_date"),
    ).withColumn("activeflag", F.when(F.col("end_date") == F.lit(HIGH_DATE), 1).otherwise(0).cast("int"))
    return with_digests(versions, keys, tracked).select(*layout)


def repaired(history: DataFrame, keys: Sequence[str], tracked: Sequence[str], layout: Sequence[str]) -> DataFrame:
    """Stored versions mended into one unbroken chain per key.

    Per key and start date the version with the latest end counts (ties: the smallest
    tracked values, NULL first).  Versions that repeat the one before them are joined to it;
    each one left ends the day before the next starts, and the last is open.  Flags and
    digests are computed anew, so repairing a repaired history changes nothing.
    """
    values = F.struct(*tracked)
    latest = F.min(F.struct((-F.datediff("end_date", F.lit(_EPOCH))).alias("_neg_end"), values.alias("_v")))
    per_start = history.groupBy(key_struct(keys).alias("_k"), "start_date").agg(latest.alias("_m")).select("_k", "start_date", "_m._v")
    by_key = Window.partitionBy("_k").orderBy("start_date")
    before = F.lag("_v").over(by_key)
    left = per_start.withColumn("_new", before.isNull() | (before != F.col("_v"))).where("_new")
    end = F.coalesce(F.date_sub(F.lead("start_date").over(by_key), 1), F.lit(HIGH_DATE))
    chain = left.select("_k.*", "_v.*", "start_date", end.alias("end_date"))
    chain = chain.withColumn("activeflag", F.when(_open(), 1).otherwise(0).cast("int"))
    return with_digests(chain, keys, tracked).select(*layout)
