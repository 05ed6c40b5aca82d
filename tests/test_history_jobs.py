import datetime as dt

import pytest

from helpers import assert_same_rows, duck, rows_of_spark
from tidewater.operators.scd import scd2_merge
from tidewater.plans import history_jobs as hist
from tidewater.plans import history_sql as sql
from tidewater.plans.inputs import PERSON_COLUMNS, date_in_name, snapshot_files, table

CASES = [
    (hist.person_point_in_time, sql.PERSON_POINT_IN_TIME_SQL),
    (hist.person_current_view, sql.PERSON_CURRENT_VIEW_SQL),
    (hist.person_digest_mismatch, sql.PERSON_DIGEST_MISMATCH_SQL),
    (hist.person_change_log, sql.PERSON_CHANGE_LOG_SQL),
    (hist.person_integrity_check, sql.PERSON_INTEGRITY_SQL),
    (hist.notes_person_as_of, sql.NOTES_PERSON_AS_OF_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_history_job_matches_duckdb_sql(spark, sf001, job, query):
    assert_same_rows(job(spark, sf001), duck(sf001), query)


def _sequential(files, close_missing):
    """Brute force: apply snapshot files one by one with plain Python."""
    versions = []  # dicts with id, first_name, email, gender, start, end
    for name, rows in files:
        d = date_in_name(name)
        distinct = {tuple(r) for r in rows}
        by_id = {}
        for r in distinct:
            by_id.setdefault(r[0], []).append(r)
        clean = {k: v[0] for k, v in by_id.items() if len(v) == 1}
        present = set(by_id)
        for v in versions:
            if v["end"] is None and close_missing and v["id"] not in present:
                v["end"] = d - dt.timedelta(days=1)
        for k, r in clean.items():
            cur = [v for v in versions if v["id"] == k and v["end"] is None]
            if cur and tuple(cur[0]["vals"]) == tuple(r[1:]):
                continue
            for v in cur:
                v["end"] = d - dt.timedelta(days=1)
            versions.append({"id": k, "vals": r[1:], "start": d, "end": None})
    return sorted(((v["id"], *v["vals"], v["start"].isoformat(),
                    (v["end"] or dt.date(9999, 12, 31)).isoformat()) for v in versions), key=repr)


@pytest.mark.parametrize("close_missing", [False, True])
def test_rebuilt_person_history_equals_sequential_loads(spark, sf001, close_missing):
    rows = table(spark, sf001, "person_rows")
    names = snapshot_files(spark, sf001, "person_rows", hist.MONTHLY_PERSON)
    files = [(n, [tuple(r) for r in rows.where(rows.file_name == n).select(*PERSON_COLUMNS).collect()])
             for n in names]
    want = _sequential(files, close_missing)
    job = hist.person_history_close_missing if close_missing else hist.person_history_backfill
    got_df = job(spark, sf001).select("id", "first_name", "email", "gender", "start_date", "end_date")
    assert rows_of_spark(got_df) == want


def test_rebuild_equals_repeated_merge(spark, sf001):
    rows = table(spark, sf001, "person_rows")
    names = snapshot_files(spark, sf001, "person_rows", hist.MONTHLY_PERSON)
    current = None
    for n in names:
        src = rows.where(rows.file_name == n).select(*PERSON_COLUMNS)
        current = scd2_merge(src, current, ["id"], date_in_name(n), partitions=["activeflag", "gender"]).table
        current = spark.createDataFrame(current.collect(), current.schema)
    assert rows_of_spark(current) == rows_of_spark(hist.person_history_backfill(spark, sf001))
