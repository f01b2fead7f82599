"""Average ranks and the authority/follower agreement jobs, checked against pandas."""

import os

import pandas as pd
import pytest

from graphloom.operators.ranking import average_rank
from graphloom.plans import follows
from pyspark.sql import functions as F


def test_average_rank_with_ties_and_a_hot_value(spark):
    # One value held by a third of the rows, a few ties elsewhere, negatives.
    values = [0.0] * 40 + [float(v % 7) - 3.0 for v in range(80)]
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id bigint, v double")
    got = {r["id"]: r["r"] for r in average_rank(df, F.col("v"), "id", "r").collect()}
    expected = pd.Series(values).rank(method="average", ascending=False)
    assert got == {i: float(expected[i]) for i in range(len(values))}


def test_average_rank_of_empty_table(spark):
    df = spark.createDataFrame([], "id bigint, v double")
    assert average_rank(df, F.col("v"), "id", "r").count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_agreement_matches_pandas_ranks(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    df = follows.hub_authority_agreement(spark, data_dir, rounds=5).toPandas()
    edges = follows.follow_edges(spark, data_dir).toPandas()
    followers = edges.drop_duplicates(["src", "dst"]).groupby("dst").size()
    accounts = set(edges["src"]) | set(edges["dst"])
    assert set(df["id"]) == accounts
    assert (df["followers"] == df["id"].map(followers).fillna(0).astype("int64")).all()
    expected_a = df["authority"].round(9).rank(method="average", ascending=False)
    expected_f = df["followers"].rank(method="average", ascending=False)
    assert (df["authority_rank"] == expected_a).all()
    assert (df["follower_rank"] == expected_f).all()
    assert (df["rank_gap"] == df["follower_rank"] - df["authority_rank"]).all()
    summary = follows.authority_degree_correlation(spark, data_dir, rounds=5).first()
    assert summary["n_accounts"] == len(df)
    assert summary["spearman"] == pytest.approx(expected_a.corr(expected_f), abs=1e-9)
