"""Scratch space on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gridledger.runtime.files import Folder


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a directory under ``spark.checkpoint.dir`` that is deleted on application exit, and return its path.

    The checkpoint directory is required except in local mode, which falls back to the system temp directory.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = Path(tempfile.gettempdir()).as_uri()
    return Folder(spark, base_dir).create_temporary(f"gridledger-{label}")


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to scratch space as Parquet and read it back.

    This truncates lineage in a way that survives executor loss, and gives the optimizer accurate size
    statistics for choosing broadcast joins.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, 'step')}/rows"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
