"""Connected components of a link table, computed with DataFrame operations only.

Links are folded into stars around the smallest node of each neighbourhood until
nothing changes, which takes a number of passes that grows with the logarithm of the
longest chain.  Each pass is cut off by a reliable checkpoint, so a lost executor
costs one pass at most.  Minimums combine before the shuffle and the joins are plain
equi-joins, so a node with very many links is split like any other skewed join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import scratch_root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder and read from there."""
    scratch_root(df.sparkSession)
    return df.checkpoint()


#: Rows of links to a task; few links are not spread over all shuffle partitions.
_TASK_ROWS = 100_000
_LEAST_TASKS = 8


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every linked node.

    Links with a NULL end are ignored, as are repeated links and links of a node to
    itself.  An empty table has no components.
    """
    pair = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
    now = checkpointed(pair.distinct())
    before, state = None, _fingerprint(now)
    # No pass has more rows than twice the links, so their number bounds the tasks.
    tasks = max(_LEAST_TASKS, state[0] // _TASK_ROWS)
    now = now.coalesce(tasks)
    while state != before:
        both = now.unionByName(now.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.min("low").alias("least"))
        # Every larger neighbour of a node moves to the smallest one.
        least = least.select("node", F.least("node", "least").alias("least"))
        large = both.where(F.col("low") > F.col("node")).join(least, "node")
        large = large.select(F.col("low").alias("node"), F.col("least").alias("low")).coalesce(tasks).distinct().coalesce(tasks)
        # The smaller neighbours of a node, and the node, move to the smallest one.
        root = large.groupBy("node").agg(F.min("low").alias("least"))
        small = large.join(root, "node").where(F.col("low") != F.col("least"))
        small = small.select(F.col("low").alias("node"), F.col("least").alias("low"))
        now = small.unionByName(root.withColumnRenamed("least", "low")).coalesce(tasks)
        now = checkpointed(now.distinct().coalesce(tasks))
        before, state = state, _fingerprint(now)
    roots = now.select(F.col("low").alias("node")).distinct()
    return now.withColumnRenamed("low", "component").unionByName(roots.withColumn("component", F.col("node")))
