"""Stored tables read as streams, whether they are one file or a folder of files."""

from __future__ import annotations

from helpers import data_dir
from tidewater.plans import text_jobs


def _in_folders(spark, source, target, names, parts=3):
    for name in names:
        spark.read.parquet(f"{source}/{name}.parquet").repartition(parts).write.parquet(f"{target}/{name}.parquet")
    return str(target)


def _consumed(stream, folder):
    rows = []
    query = stream.writeStream.foreachBatch(lambda batch, _: rows.extend(r.n for r in batch.collect()))
    query.option("checkpointLocation", str(folder)).trigger(availableNow=True).start().awaitTermination()
    return sorted(rows)


def test_notes_that_arrive_in_several_batches_are_all_kept(spark, tmp_path):
    folder = _in_folders(spark, data_dir("sf0.001"), tmp_path, ("notes", "entity_dictionary"))
    notes = text_jobs.streaming_note_redaction(spark, folder)
    assert notes.count() == spark.read.parquet(f"{folder}/notes.parquet").select("note_id").distinct().count() > 0
