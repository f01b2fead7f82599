"""Reports that hold saved community runs against the friendship graph and declared groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.operators.components import connected_components as components_of
from graphloom.plans.friendship import load_clean_edge_files
from graphloom.plans.outputs import output_dir, write_table
from graphloom.runtime import Workspace
from graphloom.sources.tables import read_table

MEMBERSHIP = ("run_id", "round", "vertex_id", "label", "weight")
STRONG_LABEL = 0.75 - 1e-9


def final_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """(run_id, id, label, weight) after each saved run's last round; retried rows count once."""
    rows = read_table(spark, data_dir, "run_memberships", *MEMBERSHIP)
    last = rows.groupBy("run_id").agg(F.max("round").alias("round"))
    return (
        rows.join(last, ["run_id", "round"])
        .select("run_id", F.col("vertex_id").alias("id"), "label", "weight")
        .distinct()
    )


def latest_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, label, weight) of the most recent saved run."""
    rows = final_memberships(spark, data_dir)
    newest = rows.agg(F.max("run_id").alias("run_id"))
    return rows.join(newest, "run_id").select("id", "label", "weight")


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, component, component_size): the separate pieces of the friendship graph."""
    ws = Workspace(spark, "pieces")
    found = ws.materialize(components_of(load_clean_edge_files(spark, data_dir), ws), "components")
    ws.close(keep=(found,))
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return found.join(sizes, "component").select("id", "component", "component_size")


def split_disconnected_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved memberships with the part of the community that friendships really join.

    A vertex is told apart by community here, so one search over all communities
    finds the parts of each."""
    ws = Workspace(spark, "parts")
    members = ws.materialize(final_memberships(spark, data_dir), "members")
    arcs = load_clean_edge_files(spark, data_dir).where("src < dst")
    here = members.select("run_id", "label", F.col("id").alias("src"))
    there = members.select("run_id", "label", F.col("id").alias("dst"))

    def place(vertex: str) -> F.Column:
        # Ordered by run and label first, so a part's smallest place is its smallest vertex.
        return F.struct("run_id", "label", F.col(vertex).alias("id")).alias(vertex)

    inside = arcs.join(here, "src").join(there, ["run_id", "label", "dst"]).select(place("src"), place("dst"))
    found = components_of(inside, ws).select("id.*", F.col("component.id").alias("part"))
    parts = ws.materialize(
        members.join(found, ["run_id", "label", "id"], "left").withColumn("part", F.coalesce("part", "id")), "parts"
    )
    ws.close(keep=(parts,))
    sizes = parts.groupBy("run_id", "label", "part").agg(F.count(F.lit(1)).alias("part_size"))
    return parts.join(sizes, ["run_id", "label", "part"]).select(
        "run_id", "id", "label", "weight", "part", "part_size"
    )


def community_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ties between each run's communities: every friendship gives the product of its ends'
    weights to each pair of their labels."""
    members = final_memberships(spark, data_dir)
    pairs = load_clean_edge_files(spark, data_dir).where("src < dst")
    a = members.select("run_id", F.col("id").alias("src"), F.col("label").alias("la"), F.col("weight").alias("wa"))
    b = members.select("run_id", F.col("id").alias("dst"), F.col("label").alias("lb"), F.col("weight").alias("wb"))
    tied = pairs.join(a, "src").join(b, ["run_id", "dst"]).select(
        "run_id",
        F.least("la", "lb").alias("label_a"),
        F.greatest("la", "lb").alias("label_b"),
        "src",
        "dst",
        (F.col("wa") * F.col("wb")).alias("product"),
    )
    # A friendship can tie two communities both ways round; it counts once.
    per_friendship = tied.groupBy("run_id", "label_a", "label_b", "src", "dst").agg(F.sum("product").alias("product"))
    return per_friendship.groupBy("run_id", "label_a", "label_b").agg(
        F.sum("product").alias("strength"), F.count(F.lit(1)).alias("n_friendships")
    )


def _best_match(pairs: DataFrame, keys: list[str], other: str, score: str) -> DataFrame:
    """Of each key's ``other`` values, the one with the highest score, then the smallest."""
    best = F.min(F.struct((-F.col(score)).alias("s"), F.col(other).alias("o"), "shared")).alias("best")
    return pairs.groupBy(*keys).agg(best).select(
        *keys, F.col("best.o").alias(other), F.col("best.shared").alias("shared"), (-F.col("best.s")).alias(score)
    )


def score_against_groups(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """For each run and declared group, the community that recovers the group best (F1).

    Writes two tables: ``scores``, which is returned, and ``mean_scores``, each run's mean."""
    folder = output_dir(spark, "group_scores", out_dir)
    scores = write_table(_group_scores(spark, data_dir), folder, "scores")
    write_table(mean_group_score(scores), folder, "mean_scores")
    return scores


def _group_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    members = final_memberships(spark, data_dir).select("run_id", "label", "id")
    groups = (
        read_table(spark, data_dir, "seed_groups", "group_id", "members")
        .select("group_id", F.explode("members").alias("id"))
        .where("id is not null")
        .distinct()
    )
    sizes = members.groupBy("run_id", "label").agg(F.count(F.lit(1)).alias("community_size"))
    group_sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    shared = members.join(groups, "id").groupBy("run_id", "group_id", "label").agg(F.count(F.lit(1)).alias("shared"))
    scored = (
        shared.join(sizes, ["run_id", "label"])
        .join(group_sizes, "group_id")
        .withColumn("f1", 2 * F.col("shared") / (F.col("group_size") + F.col("community_size")))
    )
    best = _best_match(scored, ["run_id", "group_id"], "label", "f1")
    # One number per saved run.
    runs = [r["run_id"] for r in members.select("run_id").distinct().collect()]
    every = group_sizes.withColumn("run_id", F.explode(F.array(*map(F.lit, runs)).cast("array<bigint>")))
    zero = F.lit(0.0)
    return (
        every.join(best, ["run_id", "group_id"], "left")
        .join(sizes, ["run_id", "label"], "left")
        .select(
            "run_id",
            "group_id",
            "label",
            F.coalesce("shared", F.lit(0)).alias("shared"),
            F.coalesce(F.col("shared") / F.col("community_size"), zero).alias("precision"),
            F.coalesce(F.col("shared") / F.col("group_size"), zero).alias("recall"),
            F.coalesce("f1", zero).alias("f1"),
        )
    )


def mean_group_score(scores: DataFrame) -> DataFrame:
    """(run_id, mean_f1, n_groups) of ``score_against_groups``: one figure to compare runs by."""
    return scores.groupBy("run_id").agg(F.avg("f1").alias("mean_f1"), F.count(F.lit(1)).alias("n_groups"))


def track_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of each community from one saved run to the next."""
    members = final_memberships(spark, data_dir).select("run_id", "label", "id")
    runs = members.select("run_id").distinct()
    # One row per saved run, so the window without partitions sees a handful of rows.
    steps = runs.withColumn("before", F.lag("run_id").over(Window.orderBy("run_id"))).where("before is not null")
    sizes = members.groupBy("run_id", "label").agg(F.count(F.lit(1)).alias("size"))

    def side(rows: DataFrame, run: str, label: str, size: str | None = None) -> DataFrame:
        extra = [F.col("size").alias(size)] if size else [F.col("id")]
        return rows.select(F.col("run_id").alias(run), F.col("label").alias(label), *extra)

    def stepped(rows: DataFrame) -> DataFrame:
        return steps.join(rows, "before").select("run_id", *[c for c in rows.columns if c != "before"])

    earlier = stepped(side(members, "before", "previous_label"))
    later = side(members, "run_id", "label")
    old = stepped(side(sizes, "before", "previous_label", "old_size"))
    new = side(sizes, "run_id", "label", "new_size").join(steps.select("run_id"), "run_id", "left_semi")
    shared = (
        earlier.join(later, ["run_id", "id"])
        .groupBy("run_id", "previous_label", "label")
        .agg(F.count(F.lit(1)).alias("shared"))
        .join(old, ["run_id", "previous_label"])
        .join(new, ["run_id", "label"])
        .withColumn("similarity", F.col("shared") / (F.col("old_size") + F.col("new_size") - F.col("shared")))
    )
    of_new = _best_match(shared, ["run_id", "label"], "previous_label", "similarity")
    of_old = _best_match(shared, ["run_id", "previous_label"], "label", "similarity")
    columns = ("run_id", "event", "previous_label", "label", "shared", "similarity")
    mutual = of_old.select("run_id", "previous_label", "label", F.lit(True).alias("mutual"))
    none = {"shared": F.lit(0).cast("bigint"), "similarity": F.lit(0.0)}
    later_events = of_new.join(mutual, ["run_id", "previous_label", "label"], "left").withColumn(
        "event", F.when(F.col("mutual"), "continued").otherwise("split")
    )
    merged = of_old.join(
        of_new.select("run_id", "previous_label", "label"), ["run_id", "previous_label", "label"], "left_anti"
    ).withColumn("event", F.lit("merged"))
    fresh = new.join(of_new, ["run_id", "label"], "left_anti").withColumns(
        none | {"event": F.lit("new"), "previous_label": F.lit(None).cast("bigint")}
    )
    gone = old.join(of_old, ["run_id", "previous_label"], "left_anti").withColumns(
        none | {"event": F.lit("vanished"), "label": F.lit(None).cast("bigint")}
    )
    events = [later_events, merged, fresh, gone]
    out = events[0].select(*columns)
    for more in events[1:]:
        out = out.unionByName(more.select(*columns))
    return out


def lasting_groups(spark: SparkSession, data_dir: str, smallest: int = 3) -> DataFrame:
    """(labels, id, size): accounts that every saved run kept together in one of its communities.

    ``labels`` names the communities, one per run in ascending order of runs.  The runs are
    taken one after another.  Groups that have become too small are dropped before the next
    run, so an account with many labels is not spread over all their combinations."""
    ws = Workspace(spark, "lasting")
    members = ws.materialize(final_memberships(spark, data_dir).select("run_id", "id", "label").distinct(), "members")
    # One number per saved run.
    runs = sorted(r["run_id"] for r in members.select("run_id").distinct().collect())
    together = None
    for run in runs:
        label = F.col("label").cast("string")
        turn = members.where(F.col("run_id") == run)
        if together is None:
            picks = turn.select(label.alias("labels"), "id")
        else:
            picks = together.join(turn, "id").select(F.concat_ws(",", "labels", label).alias("labels"), "id")
        picks = ws.materialize(picks, "picks")
        sizes = picks.groupBy("labels").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= smallest)
        together = picks.join(sizes, "labels").select("labels", "id", "size")
    if together is None:
        return spark.createDataFrame([], "labels string, id bigint, size bigint")
    found = ws.materialize(together, "groups")
    ws.close(keep=(found,))
    return found


def place_new_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities for accounts that joined after the last saved run, taken from their friends.

    Each wave places the accounts next to those placed before it.  Only the last
    wave can bring labels to new accounts' neighbours for the first time, so a
    wave starts from it and then reads all placed neighbours."""
    ws = Workspace(spark, "newcomers")
    arcs = ws.materialize(load_clean_edge_files(spark, data_dir).where("src != dst"), "arcs")
    known = ws.materialize(latest_memberships(spark, data_dir), "known")
    vertices = load_clean_edge_files(spark, data_dir).select(F.col("src").alias("id")).distinct()
    waiting = ws.materialize(vertices.join(known, "id", "left_anti"), "waiting")
    placed = known
    waves: list[DataFrame] = []
    fresh = known
    while True:
        reached = arcs.join(fresh.select(F.col("id").alias("src")).distinct(), "src", "left_semi")
        turn = waiting.join(reached.select(F.col("dst").alias("id")).distinct(), "id", "left_semi")
        around = arcs.join(turn.select(F.col("id").alias("dst")), "dst", "left_semi")
        sums = (
            around.select("src", F.col("dst").alias("newcomer"))
            .join(placed.select(F.col("id").alias("src"), "label", F.col("weight").alias("given")), "src")
            .groupBy(F.col("newcomer").alias("id"), "label")
            .agg(F.sum("given").alias("w"))
        )
        top = sums.groupBy("id").agg(F.max("w").alias("top"))
        strong = sums.join(top, "id").where(F.col("w") >= STRONG_LABEL * F.col("top")).select("id", "label", "w")
        totals = strong.groupBy("id").agg(F.sum("w").alias("total"))
        wave = ws.materialize(
            strong.join(totals, "id").select("id", "label", (F.col("w") / F.col("total")).alias("weight")), "wave"
        )
        if wave.isEmpty():
            break
        waves.append(wave.withColumn("wave", F.lit(len(waves) + 1)))
        placed = ws.materialize(placed.unionByName(wave), "placed")
        waiting = ws.materialize(waiting.join(wave, "id", "left_anti"), "waiting")
        fresh = wave
    own = F.col("id").alias("label")
    alone = waiting.select("id", own, F.lit(1.0).alias("weight"), F.lit(0).alias("wave"))
    for wave in waves:
        alone = alone.unionByName(wave)
    return alone


# Friends of one account in one community that a task compares with all others there.
FRIENDS_PER_PART = 500


def suggest_friends(spark: SparkSession, data_dir: str, most: int = 10) -> DataFrame:
    """People an account may know: members of its communities, not yet friends, by the
    number of common friends.

    Paths over a common friend are only formed between members of one community.  Accounts
    that share several are counted once, in the smallest of them.  The many friends that a
    popular account has in one community are compared in several tasks."""
    ws = Workspace(spark, "suggestions")
    arcs = ws.materialize(load_clean_edge_files(spark, data_dir).where("src != dst"), "arcs")
    members = latest_memberships(spark, data_dir).select("id", "label").distinct()
    labels = members.groupBy("id").agg(F.collect_set("label").alias("labels"))
    ends = arcs.join(labels.withColumnRenamed("id", "src"), "src").select(
        "src", F.col("dst").alias("via"), "labels", F.explode("labels").alias("label")
    )
    ends = ws.materialize(ends, "ends")
    parts = F.ceil(F.col("n") / FRIENDS_PER_PART).cast("int").alias("parts")
    met = ends.groupBy("via", "label").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("via", "label", parts)
    ends = ends.join(met, ["via", "label"])
    first = ends.withColumn("part", F.pmod(F.xxhash64("src"), "parts").cast("int")).drop("parts")
    others = ends.select(
        "via", "label", F.col("src").alias("other"), F.col("labels").alias("theirs"),
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
    )
    one_shared = (F.size("labels") == 1) | (F.size("theirs") == 1)
    smallest = F.col("label") == F.array_min(F.array_intersect("labels", "theirs"))
    paths = (
        first.join(others, ["via", "label", "part"])
        .where((F.col("src") < F.col("other")) & (one_shared | smallest))
        .groupBy("src", "other")
        .agg(F.count(F.lit(1)).alias("common_friends"))
        .join(arcs.withColumnRenamed("dst", "other"), ["src", "other"], "left_anti")
    )
    both = paths.select(F.explode(F.array(F.struct(F.col("src").alias("id"), F.col("other").alias("suggested_id")),
                                          F.struct(F.col("other").alias("id"), F.col("src").alias("suggested_id")))).alias("p"),
                        "common_friends").select("p.*", "common_friends")
    order = Window.partitionBy("id").orderBy(F.desc("common_friends"), "suggested_id")
    return (
        both.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= most)
        .select("id", "rank", "suggested_id", "common_friends")
    )
