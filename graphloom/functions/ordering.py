"""Column expressions that order vertices and labels deterministically."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIE_BREAKS = ("id", "hash")

# Weights are compared after rounding to this many decimals, so that sums
# taken in different shuffle orders still tie.
WEIGHT_DECIMALS = 9


def seed_priority(degree: Column, vertex: Column, tie_break: str = "id") -> Column:
    """Search priority of a core seed; a smaller struct is visited earlier.

    Higher degree comes first.  ``"id"`` then orders equal degrees by id;
    ``"hash"`` orders them by a hash of the id first, which keeps the number
    of seeding rounds small on regular graphs.
    """
    if tie_break == "id":
        return F.struct((-degree).alias("neg_degree"), vertex.alias("id"))
    if tie_break == "hash":
        return F.struct(
            (-degree).alias("neg_degree"),
            F.md5(vertex.cast("string")).alias("hash"),
            vertex.alias("id"),
        )
    raise ValueError(f"tie_break must be one of {TIE_BREAKS}, got {tie_break!r}")


def label_preference(label: Column, weight: Column) -> Column:
    """Key whose minimum is the heaviest label, ties going to the smallest label."""
    return F.struct((-F.round(weight, WEIGHT_DECIMALS)).alias("neg_weight"), label.alias("label"))
