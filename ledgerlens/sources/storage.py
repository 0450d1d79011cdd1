"""Where jobs keep their outputs, state and lineage cuts.

Everything goes under the shared folder that the cluster names in ``spark.checkpoint.dir``, never
under a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

APP_FOLDER = "ledgerlens"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when the cluster names none."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write below the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(shared_root(spark), "rdd"))


def job_folder(spark: SparkSession, job: str, source: str | None = None) -> str:
    """A folder for one job's outputs; keyed by the source so two inputs never share state."""
    parts = [shared_root(spark), APP_FOLDER, job]
    if source is not None:
        place = source.rstrip("/") if "://" in source else os.path.abspath(source)
        parts.append(hashlib.sha1(place.encode()).hexdigest()[:12])
    return os.path.join(*parts)


class Scratch:
    """Tables that a job writes to a new folder below ``spark.checkpoint.dir`` and removes once they are used up."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = f"{shared_root(spark)}/{APP_FOLDER}/{job}-{uuid.uuid4().hex}"
        self.paths: dict[str, str] = {}

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written and read back, which ends its lineage. A name is used once.

        Shuffle files of the write go as soon as it is done; nothing reads them again.
        """
        path = self.paths[name] = f"{self.folder}/{name}"
        before = self.spark.conf.get(SHUFFLE_CLEANUP)
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self, *names: str) -> None:
        """Delete tables of this job that no later step reads."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
