"""Session-level helpers: reliable checkpoints and scratch locations.

Lineage is cut with ``DataFrame.checkpoint`` into the folder the cluster names
in ``spark.checkpoint.dir``; that folder must be shared by all executors, so a
lost executor never takes materialized data with it. A machine-local temporary
folder is only used when Spark runs in local mode and nothing is configured.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set from configuration if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="salesmart-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to reliable checkpoint storage and return the re-read DataFrame."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class Workspace:
    """Parquet copies of intermediate results in the shared folder, removed on leaving.

    Later steps read only the columns they need from such a copy, and it
    survives lost executors.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._path, self._copies = spark, scratch_location(spark, name), 0

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the re-read DataFrame."""
        self._copies += 1
        path = f"{self._path}/{self._copies}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def scratch_location(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the shared checkpoint folder for job outputs."""
    return f"{checkpoint_dir(spark).rstrip('/')}/salesmart-{name}-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def in_parallel(*steps: Callable):
    """Run independent steps that each submit Spark jobs from their own thread.

    Spark schedules jobs from several threads side by side, so small
    independent jobs (one per dimension, say) overlap instead of queueing.
    Results come back in the order given; the first error is raised.
    """
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]
