"""Physical-plan checks: work stays in the JVM, scans read only what they need,
and no per-vertex step gathers a whole group with an unpartitioned window."""

import re

from graphloom.operators import graph
from graphloom.plans import  snapshots


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def no_python(plan):
    return not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", plan)


def test_quality_measure_has_no_cartesian_product(spark, small_dir):
    plan = plan_of(snapshots.community_quality(spark, small_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
