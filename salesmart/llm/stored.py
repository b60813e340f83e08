"""Intermediate tables in the shared folder, and joins with sides of a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import scratch_location

#: Bytes that are broadcast at most.
BROADCAST_BYTES = 20_000_000


class Scratch:
    """Parquet tables that one operator run writes and removes again."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.path, self.tables = spark, scratch_location(spark, name), 0

    def store(self, frame: DataFrame) -> DataFrame:
        """Write a frame and read it back, which cuts its lineage and survives lost executors."""
        self.tables += 1
        path = f"{self.path}/{self.tables}"
        frame.write.parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)

    def remove(self) -> None:
        """Delete this run's own tables."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def if_small(frame: DataFrame, row_bytes: int = 50) -> DataFrame:
    """A stored frame, marked for broadcast if its counted rows of at most ``row_bytes`` allow it."""
    return F.broadcast(frame) if frame.count() * row_bytes <= BROADCAST_BYTES else frame
