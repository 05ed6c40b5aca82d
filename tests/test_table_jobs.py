"""Jobs that create and read stored tables, each called twice."""

import logging

from helpers import data_dir, rows_of_spark
from tidewater.plans import dimension_jobs as dim
from tidewater.plans.inputs import table
from tidewater.sources.tables import Warehouse


def test_table_scan_says_whether_the_table_exists(spark, caplog):
    d, wh = data_dir("sf0.001"), Warehouse.scratch(spark, "scan-twice")
    with caplog.at_level(logging.WARNING):
        first = rows_of_spark(dim.person_table_scan(spark, d, wh))
        assert "does not exist" in caplog.text
        caplog.clear()
        assert rows_of_spark(dim.person_table_scan(spark, d, wh)) == first
        assert "crm.personal exists" in caplog.text
    assert first == rows_of_spark(table(spark, d, "person_history").select(*dim.PERSON_LAYOUT))


def test_creating_a_table_again_changes_nothing(spark):
    d = data_dir("sf0.001")
    for job, name in ((dim.create_insurance_table, "insurance-twice"), (dim.create_person_external_table, "person-twice")):
        wh = Warehouse.scratch(spark, name)
        first = rows_of_spark(job(spark, d, warehouse=wh))
        assert first and rows_of_spark(job(spark, d, warehouse=wh)) == first
