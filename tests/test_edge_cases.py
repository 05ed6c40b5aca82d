"""Edge cases of the merges and table operations, on small rows built here.

All rows below are made up for the tests."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import rows_of_spark
from tidewater.functions.digest import HIGH_DATE
from tidewater.operators.columns import LoadSpecError
from tidewater.operators.scd import scd1_merge, scd2_merge
from tidewater.plans.loads import ColumnSetError, load_file
from tidewater.sources.manifest import ManifestError, route_arrivals, specs_for_run
from tidewater.sources.tables import Warehouse

D1 = dt.date(2024, 1, 1)
D2 = dt.date(2024, 2, 1)
KVP = "k string, v string, p string"


def df(spark, rows, schema=KVP):
    return spark.createDataFrame(rows, schema)


def test_type1_drops_missing_keys_unless_keep(spark):
    first = scd1_merge(df(spark, [("1", "x", "a"), ("2", "y", "a")]), None, ["k"]).table
    second = df(spark, [("1", "x", "a")])
    assert sorted(r.k for r in scd1_merge(second, first, ["k"]).table.collect()) == ["1"]
    assert sorted(r.k for r in scd1_merge(second, first, ["k"], missing="keep").table.collect()) == ["1", "2"]


def test_partition_move_leaves_no_stale_row(spark):
    wh = Warehouse.scratch(spark, "edge-move")
    load_file(wh, "s", "t1", df(spark, [("1", "x", "a")]), 1, ["k"], ["p"])
    load_file(wh, "s", "t1", df(spark, [("1", "x", "b")]), 1, ["k"], ["p"])
    assert [(r.k, r.p) for r in wh.read("s", "t1").collect()] == [("1", "b")]
    load_file(wh, "s", "t2", df(spark, [("1", "x", "a")]), 2, ["k"], ["p"], load_date=D1)
    load_file(wh, "s", "t2", df(spark, [("1", "x", "b")]), 2, ["k"], ["p"], load_date=D2)
    got = sorted((r.p, r.activeflag, r.end_date) for r in wh.read("s", "t2").collect())
    assert got == [("a", 0, dt.date(2024, 1, 31)), ("b", 1, HIGH_DATE)]


@pytest.mark.parametrize("scd_type", [1, 2])
def test_reloading_an_unpartitioned_table(spark, scd_type):
    wh = Warehouse.scratch(spark, f"edge-unpart{scd_type}")
    for day in (D1, D2):
        load_file(wh, "s", "t", df(spark, [("1", "x", "a"), ("2", "y", "b")]), scd_type, ["k"], load_date=day)
    assert wh.read("s", "t").count() == 2


def test_identical_rows_count_once_and_differing_rows_are_ambiguous(spark):
    stored = scd1_merge(df(spark, [("1", "old", "a")]), None, ["k"]).table
    src = df(spark, [("1", "x", "a"), ("1", "x", "a"), ("2", "y", "a"), ("2", "z", "a")])
    merged = scd1_merge(src, stored, ["k"])
    assert sorted((r.k, r.v) for r in merged.table.collect()) == [("1", "x")]
    assert merged.ambiguous_keys.count() == 1
    stored2 = scd1_merge(df(spark, [("2", "kept", "a")]), None, ["k"]).table
    assert sorted((r.k, r.v) for r in scd1_merge(src, stored2, ["k"]).table.collect()) == [("1", "x"), ("2", "kept")]


def test_same_day_change_and_earlier_load_date(spark):
    first = scd2_merge(df(spark, [("1", "x", "a")]), None, ["k"], D1).table
    same_day = scd2_merge(df(spark, [("1", "y", "a")]), first, ["k"], D1).table
    closed = [r for r in same_day.collect() if r.activeflag == 0]
    assert closed[0].end_date == D1 - dt.timedelta(days=1) < closed[0].start_date
    with pytest.raises(Exception, match="precedes an open version"):
        scd2_merge(df(spark, [("1", "z", "a")]), first, ["k"], D1 - dt.timedelta(days=5)).table.collect()


def test_header_only_file_keeps_versions_open(spark):
    first = scd2_merge(df(spark, [("1", "x", "a"), ("2", "y", "a")]), None, ["k"], D1).table
    after = scd2_merge(df(spark, []), first, ["k"], D2).table
    assert sorted((r.k, r.end_date) for r in after.collect()) == [("1", HIGH_DATE), ("2", HIGH_DATE)]


def test_changes_detected_on_values_not_digests(spark):
    first = scd2_merge(df(spark, [("1", "a_", "b"), ("2", None, "c")]), None, ["k"], D1).table
    after = scd2_merge(df(spark, [("1", "a", "_b"), ("2", "null", "c")]), first, ["k"], D2).table
    rows = after.collect()
    assert len(rows) == 4
    assert {r.recordhash for r in rows if r.k == "1"} == {rows[0].recordhash if rows[0].k == "1" else rows[1].recordhash}


def test_null_key_matches_itself_and_reload_is_idempotent(spark):
    src = df(spark, [(None, "x", "a"), ("1", "y", "a")])
    first = scd2_merge(src, None, ["k"], D1).table
    first = spark.createDataFrame(first.collect(), first.schema)
    again = scd2_merge(src, first, ["k"], D2).table
    assert rows_of_spark(again) == rows_of_spark(first)
    keys_only = df(spark, [("1",), ("2",)], "k string")
    t = scd1_merge(keys_only, None, ["k"]).table
    assert rows_of_spark(scd1_merge(keys_only, t, ["k"]).table) == rows_of_spark(t)


def test_column_order_addition_and_removal(spark):
    wh = Warehouse.scratch(spark, "edge-columns")
    load_file(wh, "s", "t", df(spark, [("1", "x", "a")]), 1, ["k"])
    before = rows_of_spark(wh.read("s", "t"))
    load_file(wh, "s", "t", df(spark, [("a", "x", "1")], "p string, v string, k string"), 1, ["k"])
    assert rows_of_spark(wh.read("s", "t")) == before
    with pytest.raises(ColumnSetError):
        load_file(wh, "s", "t", df(spark, [("1", "x", "a", "n")], KVP + ", extra string"), 1, ["k"])
    with pytest.raises(ColumnSetError):
        load_file(wh, "s", "t", df(spark, [("1", "x")], "k string, v string"), 1, ["k"])
    assert rows_of_spark(wh.read("s", "t")) == before


def test_activeflag_partition_keeps_its_type(spark):
    wh = Warehouse.scratch(spark, "edge-flag")
    load_file(wh, "s", "t", df(spark, [("1", "x", "a")]), 2, ["k"], ["activeflag", "p"], load_date=D1)
    load_file(wh, "s", "t", df(spark, [("1", "y", "a")]), 2, ["k"], ["activeflag", "p"], load_date=D2)
    t = wh.read("s", "t")
    assert dict(t.dtypes)["activeflag"] == "int"
    assert t.columns[-2:] == ["activeflag", "p"]
    assert sorted(r.activeflag for r in t.collect()) == [0, 1]


def test_partitioned_append_and_odd_column_name(spark):
    wh = Warehouse.scratch(spark, "edge-append")
    rows = df(spark, [("1", "2024-01-01", "a")], "k string, `order date` string, p string")
    wh.create("s", "t", rows.schema, ["p"])
    wh.append("s", "t", rows)
    wh.append("s", "t", rows)
    assert wh.read("s", "t").count() == 2
    assert wh.read("s", "t").columns == ["k", "order date", "p"]


def test_reserved_source_column(spark):
    with pytest.raises(LoadSpecError):
        scd2_merge(df(spark, [("1", "x")], "k string, start_date string"), None, ["k"], D1)


def test_manifest_specs_are_validated_before_loading(spark):
    manifest = spark.createDataFrame(
        [(1, "a.csv", 3, "s", "t", "k", None, None), (2, "b.csv", 1, "s", "u", " k , v ", "", None)],
        "file_id long, file_name string, scd_type int, schema string, target_table string, "
        "primary_key string, partition_column string, delimiter string")
    arrivals = spark.createDataFrame(
        [(1, "/in/a.csv", dt.datetime(2024, 1, 1), D1), (2, "/in/b.csv", dt.datetime(2024, 1, 2), D1),
         (3, "/in/c.csv", dt.datetime(2024, 1, 3), D1)],
        "arrival_id long, path string, arrived_at timestamp, business_date date")
    routed = route_arrivals(arrivals, manifest)
    with pytest.raises(ManifestError):
        specs_for_run(routed)
    specs, unlisted = specs_for_run(routed.where("file_name <> 'a.csv'"))
    assert specs[0].keys == ["k", "v"] and [u.file_name for u in unlisted] == ["c.csv"]


def test_external_table_registers_files_and_survives_drop(spark):
    wh = Warehouse.scratch(spark, "edge-external")
    loc = tempfile.mkdtemp(dir="/tmp", prefix="ext-")
    rows = df(spark, [("1", "x", "a"), ("2", "y", "b")])
    rows.write.mode("overwrite").partitionBy("p").parquet(loc)
    wh.create("s", "t", rows.schema, ["p"], location=loc)
    assert wh.read("s", "t").count() == 2
    spark.sql(f"DROP TABLE {wh.ident('s', 't')}")
    assert spark.read.parquet(loc).count() == 2


def test_staged_replace_of_a_table_read_by_its_new_contents(spark):
    wh = Warehouse.scratch(spark, "edge-replace")
    rows = df(spark, [("1", "x", "a"), ("2", "y", "b")])
    wh.save("s", "t", rows, ["p"])
    current = wh.read("s", "t")
    wh.replace("s", "t", current.where("k = '1'").withColumn("v", F.lit("z")))
    assert [(r.k, r.v, r.p) for r in wh.read("s", "t").collect()] == [("1", "z", "a")]
    parts = {r.partition for r in spark.sql(f"SHOW PARTITIONS {wh.ident('s', 't')}").collect()}
    assert parts == {"p=a"}


def _files(spark, wh, table):
    loc = spark.sql(f"DESCRIBE TABLE EXTENDED {wh.ident('s', table)}").where("col_name = 'Location'").first().data_type
    out = set()
    for root, _, files in os.walk(loc.replace("file:", "")):
        out |= {os.path.join(root, f) for f in files if f.endswith(".parquet")}
    return out


def test_type2_load_rewrites_only_touched_partitions(spark):
    wh = Warehouse.scratch(spark, "edge-touched")
    base = [(str(i), "v", p) for i, p in enumerate("abcdef")]
    load_file(wh, "s", "t", df(spark, base), 2, ["k"], ["p"], load_date=D1)
    before = _files(spark, wh, "t")
    changed = [(k, "w" if p == "c" else v, p) for k, v, p in base]
    outcome = load_file(wh, "s", "t", df(spark, changed), 2, ["k"], ["p"], load_date=D2)
    after = _files(spark, wh, "t")
    untouched = {f for f in before if "/p=c/" not in f}
    assert untouched <= after
    assert outcome is not None
    rows = sorted((r.k, r.v, r.end_date) for r in wh.read("s", "t").collect())
    assert len(rows) == 7 and ("2", "v", dt.date(2024, 1, 31)) in rows and ("2", "w", HIGH_DATE) in rows
    # Reloading the same file touches nothing.
    load_file(wh, "s", "t", df(spark, changed), 2, ["k"], ["p"], load_date=D2)
    assert _files(spark, wh, "t") == after


def test_delta_upsert_moving_the_only_row_of_a_partition(spark):
    wh = Warehouse.scratch(spark, "edge-move-delta")
    load_file(wh, "s", "t", df(spark, [("1", "x", "a"), ("2", "y", "b")]), 1, ["k"], ["p"])
    load_file(wh, "s", "t", df(spark, [("1", "x", "b")]), 1, ["k"], ["p"], missing="keep")
    assert sorted((r.k, r.p) for r in wh.read("s", "t").collect()) == [("1", "b"), ("2", "b")]
    parts = {r.partition for r in spark.sql(f"SHOW PARTITIONS {wh.ident('s', 't')}").collect()}
    assert parts == {"p=b"}


def test_stopped_partition_publish_is_recovered_from_its_stage(spark):
    from tidewater.plans.loads import RunStopped, StagedLoad
    from tidewater.session import new_scratch_dir, path_exists

    wh = Warehouse.scratch(spark, "edge-recover")
    base = [(str(i), "v", p) for i, p in enumerate("abcd")]
    load_file(wh, "s", "t", df(spark, base), 2, ["k"], ["p"], load_date=D1)
    changed = [(k, "w" if p == "b" else v, p) for k, v, p in base]
    expected = wh.scratch(spark, "edge-recover-expected")
    load_file(expected, "s", "t", df(spark, base), 2, ["k"], ["p"], load_date=D1)
    load_file(expected, "s", "t", df(spark, changed), 2, ["k"], ["p"], load_date=D2)
    stage = new_scratch_dir(spark, "edge-stage")
    with pytest.raises(RunStopped):
        load_file(wh, "s", "t", df(spark, changed), 2, ["k"], ["p"], load_date=D2, stage=stage,
                  after_stage=lambda: True)
    assert path_exists(spark, stage + "/partitions.ok")
    StagedLoad(wh, "s", "t", stage).publish()
    assert rows_of_spark(wh.read("s", "t")) == rows_of_spark(expected.read("s", "t"))
