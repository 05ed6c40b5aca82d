"""File arrivals as a stream: each arrival is routed and loaded as it lands.

The stream carries arrival records; ``foreachBatch`` hands each micro-batch to the
manifest loader, which applies the batch's arrivals in arrival order and records
every completed arrival in its durable log.  A replayed batch therefore skips what
was already loaded, and a restarted stream resumes after the last committed
arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans.manifest_load import SourceFolder, run_manifest
from tidewater.sources.tables import Warehouse
from tidewater.streaming.files import parquet_stream


def ingest_arrivals(
    spark: SparkSession,
    arrivals_path: str,
    manifest: DataFrame,
    files: SourceFolder,
    warehouse: Warehouse,
    initial=None,
) -> None:
    """Consume every arrival present in the table at ``arrivals_path`` and stop.

    Records that are present together are one batch, so they are loaded in arrival order
    however they are spread over files.
    """
    stream = parquet_stream(spark, arrivals_path)

    def load(batch: DataFrame, batch_id: int) -> None:
        run_manifest(spark, warehouse, batch, manifest, files, initial=initial)

    root = warehouse.root or spark.conf.get("spark.sql.warehouse.dir")
    q = (stream.writeStream.foreachBatch(load)
         .option("checkpointLocation", f"{root}/_checkpoints/{warehouse.prefix}arrivals")
         .trigger(availableNow=True).start())
    q.awaitTermination()
