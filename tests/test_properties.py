"""Properties of Type 2 histories built from small generated snapshot sequences
(keys and values are made up by the generator)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import rows_of_spark
from tidewater.functions.digest import HIGH_DATE
from tidewater.operators.history import rebuild_history
from tidewater.operators.scd import scd2_merge

KEYS = st.sampled_from(["1", "2", "3", None])
VALUES = st.sampled_from(["a", "b", None])
SNAPSHOT = st.lists(st.tuples(KEYS, VALUES), max_size=6)
LAYOUT = ["k", "v", "primarykey", "recordhash", "activeflag", "start_date", "end_date"]


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(SNAPSHOT, min_size=1, max_size=4))
def test_history_properties(spark, snapshots):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=31 * i) for i in range(len(snapshots))]
    current = None
    for rows, day in zip(snapshots, days):
        src = spark.createDataFrame(rows, "k string, v string")
        current = scd2_merge(src, current, ["k"], day).table
        current = spark.createDataFrame(current.collect(), current.schema)
    table = current.collect()
    # One open version per key; activeflag 1 exactly when open; no overlaps.
    by_key = {}
    for r in table:
        by_key.setdefault(r.k, []).append(r)
        assert (r.activeflag == 1) == (r.end_date == HIGH_DATE)
    for versions in by_key.values():
        assert sum(v.end_date == HIGH_DATE for v in versions) <= 1
        ordered = sorted(versions, key=lambda v: v.start_date)
        for a, b in zip(ordered, ordered[1:]):
            assert a.end_date < b.start_date
    # Reloading the last snapshot changes nothing.
    again = scd2_merge(spark.createDataFrame(snapshots[-1], "k string, v string"), current, ["k"], days[-1]).table
    assert rows_of_spark(again) == rows_of_spark(current)
    # The one-pass rebuild equals the sequence of merges.
    flat = [(i + 1, day, k, v) for i, (rows, day) in enumerate(zip(snapshots, days)) for k, v in rows]
    snaps = spark.createDataFrame(flat, "seq int, load_date date, k string, v string")
    assert rows_of_spark(rebuild_history(snaps, ["k"], ["v"], LAYOUT)) == rows_of_spark(current.select(*LAYOUT))
