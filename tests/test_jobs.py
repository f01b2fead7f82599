"""Whole jobs over the input tables compared with the sequential models."""

import random

import models
import pytest
from graphloom.plans import follows


def test_scores_restarted_from_saved_ones(spark, small_dir):
    saved = {r["id"]: r["hub"] for r in follows.valid_prior_scores(spark, small_dir).collect()}
    edges = [(r.src, r.dst) for r in follows.follow_edges(spark, small_dir).collect()]
    authority, hub = models.hits(edges, saved, 3, start=saved)
    rows = follows.hits_from_prior_scores(spark, small_dir, rounds=3).collect()
    assert {r["id"]: r["authority"] for r in rows} == pytest.approx(authority)
    assert {r["id"]: r["hub"] for r in rows} == pytest.approx(hub)


def test_best_accounts_in_order(spark):
    # Scores equal to nine decimals tie, and the smaller id comes first.
    rows = [(5, 0.5), (3, 0.5 + 1e-12), (9, 0.9), (1, 0.1), (2, 0.0)]
    best = follows.top_k(spark.createDataFrame(rows, "id bigint, hub double"), "hub", 3).collect()
    assert sorted((r["rank"], r["id"]) for r in best) == [(1, 9), (2, 3), (3, 5)]


def test_single_steps_leave_nothing_cached(spark, small_dir):
    spark.catalog.clearCache()
    assert follows.authority_step(spark, small_dir).count() == follows.hub_step(spark, small_dir).count()
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
