import pytest

from helpers import duck
from tidewater.plans import quality_jobs as qj
from tidewater.plans import quality_sql as sql


def test_distinct_keys_are_counted_exactly(spark, sf001):
    con = duck(sf001)
    exact = dict(con.execute(
        "SELECT file_name, count(DISTINCT policyID) FROM policy_rows GROUP BY 1 UNION ALL "
        "SELECT file_name, count(DISTINCT id) FROM person_rows GROUP BY 1").fetchall())
    got = {r.file_name: r.est_distinct_keys for r in qj.approx_distinct_keys_per_file(spark, sf001).collect()}
    assert got == exact
