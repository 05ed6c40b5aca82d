"""Plan shape: one join in a Type 2 merge, no Python in SCD or dictionary plans,
filters and columns pushed into the scans."""

import datetime as dt

from pyspark.sql import functions as F

from tidewater.operators import redaction as red
from tidewater.operators.scd import scd2_merge
from tidewater.plans.dimension_jobs import PERSON_PARTITIONS
from tidewater.plans.inputs import PERSON_COLUMNS, file_rows, table
from tidewater.sources.tables import Warehouse


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_type2_merge_has_one_join_and_no_python(spark, sf001):
    wh = Warehouse.scratch(spark, "plan-merge")
    hist = table(spark, sf001, "person_history")
    wh.save("crm", "personal", hist, PERSON_PARTITIONS)
    src = file_rows(spark, sf001, "person_rows", "personal_2024-01-01.csv", PERSON_COLUMNS)
    plan = _plan(scd2_merge(src, wh.read("crm", "personal"), ["id"], dt.date(2024, 1, 1)).table)
    joins = sum(plan.count(j) for j in ("SortMergeJoin", "BroadcastHashJoin", "ShuffledHashJoin"))
    assert joins == 1
    assert "Python" not in plan


def test_source_scan_pushes_file_filter_and_prunes_columns(spark, sf001):
    src = file_rows(spark, sf001, "person_rows", "personal_2024-01-01.csv", ["id"])
    plan = _plan(src)
    assert "PushedFilters: [IsNotNull(file_name), EqualTo(file_name,personal_2024-01-01.csv)]" in plan
    assert "ReadSchema: struct<file_name:string,id:string>" in plan


def test_redaction_moves_each_text_once_and_uses_no_python(spark, sf001):
    notes = table(spark, sf001, "notes").select("note_id", "text")
    out = red.redact(red.with_matches(notes, table(spark, sf001, "entity_dictionary")))
    out.collect()
    plan = _plan(out).split("Initial Plan")[0]
    assert "Python" not in plan
    texts = [line for line in plan.splitlines() if "Exchange hashpartitioning(note_id" in line]
    assert len(texts) == 2 and any("ReusedExchange" in line for line in texts)


def test_finding_matches_leaves_texts_where_they_are(spark, sf001):
    found = red.find_matches(table(spark, sf001, "notes"), table(spark, sf001, "entity_dictionary"))
    exchanged = [x for x in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning(_id" in x]
    assert len(exchanged) == 1


def test_as_of_lookup_splits_a_frequent_key(spark):
    from pyspark.sql import functions as F

    from tidewater.operators.history import attach_version_as_of
    from tidewater.sources.tables import session_conf

    day = F.lit("2024-01-05").cast("date")
    key = F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 101 == 0, None).otherwise(F.col("id") % 500)
    events = spark.range(0, 60000, 1, 8).select("id", key.alias("person"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    history = spark.range(500).select(
        F.when(F.col("id") > 0, F.col("id")).alias("person_id"), F.lit("2024-01-01").cast("date").alias("start_date"),
        F.lit("9999-12-31").cast("date").alias("end_date"), F.lit("h").alias("recordhash"))
    with session_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), \
            session_conf(spark, "spark.sql.adaptive.autoBroadcastJoinThreshold", "-1"), \
            session_conf(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k"), \
            session_conf(spark, "spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2"), \
            session_conf(spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"):
        out = attach_version_as_of(events, history, "person", day, "person_id", ["recordhash"])
        rows = out.collect()
        plan = out._jdf.queryExecution().executedPlan().toString()
    assert "skew=true" in plan
    assert len(rows) == 60000
    assert all(r["_version"] is None for r in rows if r["person"] is None)
    assert sum(r["_version"] is not None for r in rows if r["person"] == 7) >= 30000
