"""Running in- and out-degree counts per account over a stream of follow events.

Every usable event counts, however late or back-dated, so no watermark or
event-time window applies: counts are additive.  Each micro-batch aggregates
its own events to one partial row per account and writes them to its own
``batch_id=N`` partition with overwrite; the degree table is the sum of all
partials.  A replayed batch replaces its partial, so no event counts twice,
and no streaming state has to be kept for the ever-growing set of accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from graphloom.streaming.friend_arcs import _exists

FOLLOW_SCHEMA = "follower_id bigint, followee_id bigint, followed_at timestamp, via string"


def batch_degrees(events: DataFrame) -> DataFrame:
    """``(id, out_edges, in_edges)`` counted over one set of follow events."""
    usable = events.where(F.col("follower_id").isNotNull() & F.col("followee_id").isNotNull())
    sides = usable.select(
        F.inline(
            F.array(
                F.struct(F.col("follower_id").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                F.struct(F.col("followee_id").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        )
    )
    return sides.groupBy("id").agg(
        F.sum("o").cast("bigint").alias("out_edges"), F.sum("i").cast("bigint").alias("in_edges")
    )


def merge_batch(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    batch_degrees(batch).write.mode("overwrite").parquet(
        f"{table_dir.rstrip('/')}/partials/batch_id={batch_id}"
    )


def read_degree_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current counts ``(id, out_edges, in_edges)``: the sum of all partials."""
    path = f"{table_dir.rstrip('/')}/partials"
    if not _exists(spark, path):
        return spark.createDataFrame([], "id bigint, out_edges bigint, in_edges bigint")
    return spark.read.parquet(path).groupBy("id").agg(
        F.sum("out_edges").cast("bigint").alias("out_edges"),
        F.sum("in_edges").cast("bigint").alias("in_edges"),
    )


def follow_degree_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the degree stream; ``available_now`` processes what has landed and stops."""
    reader = spark.readStream.schema(FOLLOW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(source_dir)
        .writeStream.foreachBatch(lambda df, bid: merge_batch(df, bid, table_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
