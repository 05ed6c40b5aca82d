"""Edge cases of delimited lines, keys with mixed lines, digests and short notes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewater.functions.digest import digest


def test_digests_of_zone_free_timestamps_ignore_the_session_zone(spark):
    rows = spark.sql("select timestamp_ntz'2024-03-10 02:30:00' as t")
    expected = rows.select(F.sha2(F.lit("2024-03-10 02:30:00_"), 256)).first()[0]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert rows.select(digest(rows, ["t"])).first()[0] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
