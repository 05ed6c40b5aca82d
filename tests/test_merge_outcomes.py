"""What a merge stages for each key."""

from __future__ import annotations

import datetime as dt

from tidewater.operators.scd import scd2_merge


def test_rows_that_stay_are_staged_once(spark):
    def rows(*values):
        return spark.createDataFrame(list(values), "id string, name string")

    stored = scd2_merge(rows(("1", "a"), ("2", None), ("3", "c")), None, ["id"], dt.date(2024, 1, 1)).table
    merge = scd2_merge(rows(("1", "a"), ("2", "b")), stored, ["id"], dt.date(2024, 2, 1))
    staged = {r["_k"]["id"]: (r["old"] and len(r["old"]), len(r["new"])) for r in merge.outcomes.collect()}
    assert staged == {"1": (None, 1), "2": (1, 2), "3": (None, 1)}
    assert {r["id"] for r in merge.touched.collect()} == {"2"} and merge.table.count() == 4
