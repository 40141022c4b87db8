"""Late-row detection along arrival order.

A row is too late when its event time is earlier than the largest event time
among rows that arrived strictly before it, minus a lateness limit.  The
largest earlier event time is a prefix maximum along arrival order, computed
without a global sort: the distinct arrival instants are range-partitioned,
each partition takes a running maximum, and each partition adds the maximum
of all partitions before it (one value per partition, a table as small as the
partition count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def prefix_max_before(df: DataFrame, order_col: str, value_col: str, partitions: int) -> DataFrame:
    """(order_col, before): per distinct ``order_col``, the max ``value_col`` of strictly smaller ones."""
    per = df.groupBy(order_col).agg(F.max(value_col).alias("_v"))
    ranged = per.repartitionByRange(partitions, order_col).withColumn("_pid", F.spark_partition_id())
    inner = Window.partitionBy("_pid").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max("_v").over(inner))
    part_max = ranged.groupBy("_pid").agg(F.max("_v").alias("_pmax"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    prior = part_max.select("_pid", F.max("_pmax").over(earlier).alias("_prior"))
    return (local.join(F.broadcast(prior), "_pid")
            .select(order_col, F.greatest("_local", "_prior").alias("before")))
