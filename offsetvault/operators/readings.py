"""Snapshots of broker metadata and the de-duplicated log.

``partition_offsets`` and ``broker_segments`` hold several readings told apart by
``observed_at``. Those tables have one row per topic partition (and segment) per reading, so
they stay small next to the log; joins against them are broadcast joins on the topic partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TP = ["topic", "partition"]
LOG_KEY = ["topic", "partition", "offset"]


def reading(df: DataFrame, which: str = "earliest", by: tuple[str, ...] = ("topic", "partition")) -> DataFrame:
    """Rows of the earliest or latest ``observed_at`` per topic partition, exact copies once."""
    w = Window.partitionBy(*by)
    pick = F.min("observed_at") if which == "earliest" else F.max("observed_at")
    return (df.withColumn("_pick", pick.over(w))
            .filter(F.col("observed_at") == F.col("_pick"))
            .drop("_pick")
            .dropDuplicates())


def distinct_log(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The log with rows equal in (topic, partition, offset) counted once.

    Only ``columns`` are kept before the shuffle, so the de-duplication moves narrow rows.
    """
    cols = list(dict.fromkeys(LOG_KEY + (columns or [])))
    return log.select(*cols).dropDuplicates(LOG_KEY)


def in_range(log: DataFrame, offsets: DataFrame) -> DataFrame:
    """Records inside each partition's readable range ``[log_start, high_watermark)``.

    ``offsets`` is one reading: one row per topic partition, so it is broadcast.
    """
    rng = offsets.select(*TP, "log_start", "high_watermark")
    return (log.join(F.broadcast(rng), TP)
            .filter((F.col("offset") >= F.col("log_start")) & (F.col("offset") < F.col("high_watermark")))
            .drop("log_start", "high_watermark"))
