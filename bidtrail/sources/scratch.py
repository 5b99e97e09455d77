"""Scratch space on the cluster's shared storage, for intermediate results that are read more than once."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from bidtrail.sources.files import TemporaryFolder

# Compresses ids, timestamps and URLs much better than Snappy, Spark's default codec.
PARQUET_CODEC = "zstd"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may do without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return f"{TemporaryFolder(spark, get_shared_folder(spark)).uri}/{label}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to scratch space and read it back, so it is computed only once.

    This truncates the lineage and is resilient to executor loss. Downstream queries also get column
    pruning and accurate size statistics, which Spark uses to choose a join strategy.
    """
    return ScratchSpace().materialize(df, label)


class ScratchSpace:
    """Manages materialized DataFrames scoped to part of a run, such as one loop iteration or one micro-batch."""

    def __init__(self) -> None:
        self._folders: list[TemporaryFolder] = []

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self.free()

    def materialize(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` to scratch space and read it back. The result is valid until its files are freed."""
        spark = df.sparkSession
        self._folders.append(folder := TemporaryFolder(spark, get_shared_folder(spark)))
        path = f"{folder.uri}/{label}"
        df.write.parquet(path, compression=PARQUET_CODEC)
        return spark.read.schema(df.schema).parquet(path)

    def free(self, keep: int = 0) -> None:
        """Delete this instance's materialized results, except the ``keep`` most recent."""
        while len(self._folders) > keep:
            self._folders.pop(0).remove()
