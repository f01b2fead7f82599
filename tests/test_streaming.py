"""Streaming ingestion: results equal the batch jobs, and replays add nothing."""

import tempfile

from graphloom.sources.edge_files import load_clean_edge_files
from graphloom.sources.follows import follow_degrees, usable_follow_edges
from graphloom.streaming import follow_degrees as degree_stream
from graphloom.streaming import friend_arcs
from pyspark.sql import functions as F

# Made-up edge files: arcs repeat across files, one file has a bad line.
LINES = [
    ("a.txt", 1, "1\t2"), ("a.txt", 2, "2\t3"), ("a.txt", 3, "3\t3"),
    ("b.txt", 1, "2\t1"), ("b.txt", 2, "4\t5\textra"),
    ("c.txt", 1, "5\t6"), ("c.txt", 2, "six\t7"),
    ("d.txt", 1, "1\t2"), ("d.txt", 2, "-7\t+8"),
]


def arc_set(df):
    return sorted((r["src"], r["dst"]) for r in df.collect())


def test_arc_stream_equals_batch_load_across_restarts(spark):
    lines = spark.createDataFrame(LINES, friend_arcs.LINE_SCHEMA)
    root = tempfile.mkdtemp(prefix="arc-stream-")
    landing, table, ckpt = f"{root}/landing", f"{root}/table", f"{root}/ckpt"
    for wave in (["a.txt", "b.txt"], ["c.txt", "d.txt"]):
        lines.where(F.col("file_name").isin(wave)).coalesce(1).write.mode("append").parquet(landing)
        friend_arcs.friend_arc_stream(spark, landing, table, ckpt).awaitTermination()
    got = friend_arcs.read_arc_table(spark, table)
    assert got.count() == got.select("src", "dst").distinct().count()
    assert arc_set(got) == arc_set(load_clean_edge_files(lines))
    quarantined = [r["file_name"] for r in friend_arcs.read_quarantine(spark, table).collect()]
    assert quarantined == ["c.txt"]


def test_replayed_arc_batch_replaces_its_output(spark):
    lines = spark.createDataFrame(LINES, friend_arcs.LINE_SCHEMA)
    table = tempfile.mkdtemp(prefix="arc-replay-")
    first = lines.where(F.col("file_name") == "a.txt")
    second = lines.where(F.col("file_name") != "a.txt")
    friend_arcs.merge_batch(first, 0, table)
    friend_arcs.merge_batch(second, 1, table)
    friend_arcs.merge_batch(second, 1, table)
    got = friend_arcs.read_arc_table(spark, table)
    assert got.count() == got.select("src", "dst").distinct().count()
    assert arc_set(got) == arc_set(load_clean_edge_files(lines))


def test_degree_stream_counts_every_event_once(spark):
    # Made-up follow events, with a repeated row, a null id and a back-dated event.
    rows = [
        (1, 2, "2026-01-02 00:00:00", "web"), (1, 2, "2026-01-02 00:00:00", "web"),
        (2, 3, "2026-01-03 00:00:00", "app"), (None, 3, "2026-01-04 00:00:00", "app"),
        (3, 1, "2025-12-31 00:00:00", "web"), (4, 4, "2026-01-05 00:00:00", None),
    ]
    events = spark.createDataFrame(rows, "follower_id bigint, followee_id bigint, followed_at string, via string").select(
        "follower_id", "followee_id", F.col("followed_at").cast("timestamp").alias("followed_at"), "via"
    )
    root = tempfile.mkdtemp(prefix="degree-stream-")
    landing, table, ckpt = f"{root}/landing", f"{root}/table", f"{root}/ckpt"
    cut = F.lit("2026-01-03 00:00:00").cast("timestamp")
    for cond in (F.col("followed_at") < cut, F.col("followed_at") >= cut):
        events.where(cond).coalesce(1).write.mode("append").parquet(landing)
        degree_stream.follow_degree_stream(spark, landing, table, ckpt).awaitTermination()
    got = {r["id"]: (r["out_edges"], r["in_edges"]) for r in degree_stream.read_degree_table(spark, table).collect()}
    edges = usable_follow_edges(events.select("follower_id", "followee_id"))
    expected = {r["id"]: (r["out_edges"], r["in_edges"]) for r in follow_degrees(edges).collect()}
    assert got == expected
    assert got[3] == (1, 1)
