"""Where jobs write their result tables.

A job given ``out_dir`` writes its tables there; without one it writes them
to a fresh folder under the session's checkpoint folder.  Either way the
returned DataFrame reads the written table, so what the caller sees is what
was stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from graphloom.runtime import checkpoint_root


def output_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    if out_dir is not None:
        return out_dir.rstrip("/")
    return f"{checkpoint_root(spark)}/graphloom-out-{job}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as the Parquet table ``folder/name`` and read it back."""
    path = f"{folder}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_run_info(spark: SparkSession, folder: str, rounds: int, converged: bool, name: str = "run_info") -> DataFrame:
    """Record how many rounds an iterative job ran and whether it stopped by its rule."""
    info = spark.createDataFrame([(rounds, converged)], "rounds int, converged boolean")
    return write_table(info, folder, name)
