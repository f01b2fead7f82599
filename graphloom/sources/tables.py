"""Readers for the Parquet tables a job runs over.

Each reader selects only the columns its jobs use, so the scan reads just
those columns and filters applied afterwards are pushed into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df
