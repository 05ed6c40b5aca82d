"""The policy history from snapshots and deltas, compared with loading file by file."""

import datetime as dt
import random

import pytest

from helpers import data_dir
from load_rules import HIGH, clean, digest
from tidewater.functions.digest import HIGH_DATE
from tidewater.operators import timeline
from tidewater.operators.columns import stored_layout
from tidewater.operators.timeline import DatedFile
from tidewater.plans import policy_history as ph
from tidewater.plans.inputs import POLICY_COLUMNS, table
from tidewater.sources.tables import Warehouse


def plain_history(files):
    """files: (rows, date, closes) in load order -> sorted (row, start, end)"""
    out = []
    for rows, day, closes in files:
        good, unclear = clean(rows, [0])
        still_open = {v[0][0]: v for v in out if v[2] == HIGH}
        for key, (row,) in {(k[0]): (r,) for k, r in good.items()}.items():
            old = still_open.get(key)
            if old is None or old[0] != row:
                if old is not None:
                    old[2] = day - dt.timedelta(days=1)
                out.append([row, day, HIGH])
        if closes:
            for key, old in still_open.items():
                if (key,) not in good and (key,) not in unclear:
                    old[2] = day - dt.timedelta(days=1)
    return sorted((tuple(v) for v in out), key=repr)


def stored_history(df):
    return sorted(((tuple(r[c] for c in POLICY_COLUMNS), r.start_date, r.end_date) for r in df.collect()), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def policies(request, spark):
    d = data_dir(request.param)
    rows, files = ph.policy_files(spark, d)
    by_file = {}
    for r in rows.collect():
        by_file.setdefault(r.file_name, []).append(tuple(r)[1:])
    return d, files, by_file


def test_snapshots_and_deltas(spark, policies):
    d, files, by_file = policies
    assert {f.name: f.closes_missing for f in files}["insurance_delta_2024-06-15.csv"] is False and any(f.closes_missing for f in files)
    wh = Warehouse.scratch(spark, "history-test")
    found = ph.snapshots_and_deltas(spark, d, wh)
    assert stored_history(found) == plain_history([(by_file[f.name], f.load_date, f.closes_missing) for f in files])
    assert found.columns == ph.POLICY_TYPE2_LAYOUT and wh.partitions(ph.SCHEMA, ph.TABLE) == ["county"]
    for r in found.limit(50).collect():
        assert r.primarykey == digest([r.policyID]) and r.activeflag == int(r.end_date == HIGH_DATE)
        assert r.recordhash == digest([r[c] for c in POLICY_COLUMNS[1:]])
    aside = sorted((tuple(r) for r in wh.read(ph.SCHEMA, ph.ASIDE).collect()), key=repr)
    assert aside == sorted(((f.name, *r) for f in files for r in by_file[f.name] if (r[0],) in clean(by_file[f.name], [0])[1]), key=repr)


def test_deltas_after_snapshots(spark, policies):
    d, files, by_file = policies
    own = set(r.file_name for r in table(spark, d, "policy_rows").select("file_name").distinct().collect())
    order = sorted((f for f in files if f.name in own), key=lambda f: ("delta" in f.name, f.name))
    assert stored_history(ph.deltas_after_snapshots(spark, d)) == plain_history([(by_file[f.name], f.load_date, False) for f in order])


def test_late_and_wrong_policy_file(spark, policies):
    d, files, by_file = policies
    whole = [(by_file[f.name], f.load_date, f.closes_missing) for f in files]
    assert stored_history(ph.late_file_merged(spark, d)) == plain_history(whole)
    assert stored_history(ph.file_withdrawn(spark, d)) == plain_history([w for w, f in zip(whole, files) if f.name != ph.WRONG_FILE])


KEYS, TRACKED = ["k"], ["v"]
LAYOUT = stored_layout(["k", "v"], [], 2)


@pytest.mark.parametrize("seed", range(2))
def test_every_file_can_be_late_or_withdrawn(spark, seed):
    """Made-up files of a few keys, some of them deltas, with repeated and conflicting rows."""
    rng = random.Random(seed)
    files, by_file = [], {}
    for i in range(4):
        name = f"f{i}"
        files.append(DatedFile(name, dt.date(2024, 1 + i, 1), rng.random() < 0.6))
        by_file[name] = [(k, rng.choice(["x", "y", None])) for k in ["a", "b", "c", "d", "e", "f", "g", None] for _ in range(rng.choice([0, 1, 1, 1, 2]))]
    rows = spark.createDataFrame([(n, *r) for n, rs in by_file.items() for r in rs], "file_name string, k string, v string")

    def expected(chosen):
        return plain_history([(by_file[f.name], f.load_date, f.closes_missing) for f in chosen])

    def build(chosen):
        found = timeline.appearances(rows, timeline.file_table(spark, chosen), KEYS, TRACKED)
        return timeline.versions(found, KEYS, TRACKED, LAYOUT).checkpoint()

    def plain(df):
        return sorted((((r.k, r.v), r.start_date, r.end_date) for r in df.collect()), key=repr)

    whole = build(files)
    assert plain(whole) == expected(files)
    for f in files:
        others = [o for o in files if o is not f]
        merged = timeline.spliced(build(others), rows, files, f.name, KEYS, TRACKED)
        assert plain(merged.table) == expected(files), f
        withdrawn = timeline.spliced(whole, rows, files, f.name, KEYS, TRACKED, withdraw=True)
        assert plain(withdrawn.table) == expected(others), f
        assert withdrawn.touched.count() == merged.touched.count()
    again = timeline.spliced(whole, rows, files, files[2].name, KEYS, TRACKED)
    assert plain(again.table) == expected(files) and again.touched.count() == 0
