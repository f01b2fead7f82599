"""Continuous ingestion of friendship edge files into a distinct arc table.

Edge files land in a source folder as Parquet line tables ``(file_name,
line_no, line)``, each landed file holding whole edge files.  Every
micro-batch validates its edge files, quarantines the files with a bad line,
and appends only arcs the table does not hold yet.  A batch small enough to
broadcast finds its known arcs with one scan of the table and no shuffle of
it; a larger batch shuffles both sides on the arc.

Exactly-once: each batch writes its own ``batch_id=N`` partition with
overwrite, and only compares against partitions of earlier batches.  A batch
replayed after a failure or restart (same id, from the checkpoint) therefore
replaces its partial output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from graphloom.runtime import maybe_broadcast
from graphloom.sources.edge_files import load_clean_edge_files, skipped_files, validate_edge_files

LINE_SCHEMA = "file_name string, line_no bigint, line string"
# Bytes per broadcast arc row of two 64-bit ids, a generous estimate.
_ARC_ROW_BYTES = 32


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_arc_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current arc table ``(src, dst, weight)``."""
    path = f"{table_dir.rstrip('/')}/arcs"
    if not _exists(spark, path):
        return spark.createDataFrame([], "src bigint, dst bigint, weight int")
    return spark.read.parquet(path).select("src", "dst", "weight")


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Edge files set aside because of a bad line, with the batch that saw them."""
    path = f"{table_dir.rstrip('/')}/quarantine"
    if not _exists(spark, path):
        return spark.createDataFrame(
            [], "file_name string, n_bad bigint, first_bad_line_no bigint, first_bad_line string, batch_id bigint"
        )
    return spark.read.parquet(path)


def merge_batch(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Fold one micro-batch of edge-file lines into the arc table."""
    spark = batch.sparkSession
    base = table_dir.rstrip("/")
    lines = batch.persist()
    try:
        report = validate_edge_files(lines).persist()
        skipped_files(report).write.mode("overwrite").parquet(f"{base}/quarantine/batch_id={batch_id}")
        arcs = load_clean_edge_files(lines, report).persist()
        fresh = arcs
        if _exists(spark, f"{base}/arcs"):
            earlier = spark.read.parquet(f"{base}/arcs").where(F.col("batch_id") < F.lit(batch_id))
            # The arcs of this batch already in the table: the batch side is
            # broadcast when its counted size allows, so the table is only
            # scanned (two columns), not shuffled; the final anti-join then
            # moves batch-sized data only.
            keys = maybe_broadcast(arcs.select("src", "dst"), arcs.count(), _ARC_ROW_BYTES)
            seen = earlier.select("src", "dst").join(keys, ["src", "dst"], "left_semi")
            fresh = arcs.join(seen, ["src", "dst"], "left_anti")
        fresh.write.mode("overwrite").parquet(f"{base}/arcs/batch_id={batch_id}")
        arcs.unpersist()
        report.unpersist()
    finally:
        lines.unpersist()


def friend_arc_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingestion stream; ``available_now`` processes what has landed and stops."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(source_dir)
        .writeStream.foreachBatch(lambda df, bid: merge_batch(df, bid, table_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
