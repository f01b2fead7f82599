"""Prior hub/authority score tables: screening before they seed a HITS run.

Exact copies of a row count once.  An account with two different rows is
ambiguous; an account whose authority or hub is null, not finite or negative
is unusable.  Every other account is a valid starting score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REJECT_REASONS = ("conflicting_rows", "null_score", "not_finite", "negative")


def _screened(prior: DataFrame) -> DataFrame:
    rows = prior.select("account_id", "authority", "hub", "last_authority", "last_hub").distinct()
    per_account = rows.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.first(F.struct("authority", "hub", "last_authority", "last_hub")).alias("s"),
    )
    a, h = F.col("s.authority"), F.col("s.hub")

    def not_finite(c):
        return F.isnan(c) | (F.abs(c) == F.lit(float("inf")))

    reason = (
        F.when(F.col("n_rows") >= 2, F.lit("conflicting_rows"))
        .when(a.isNull() | h.isNull(), F.lit("null_score"))
        .when(not_finite(a) | not_finite(h), F.lit("not_finite"))
        .when((a < 0) | (h < 0), F.lit("negative"))
    )
    return per_account.select("account_id", "s", reason.alias("reason"))


def rejected_prior_scores(prior: DataFrame) -> DataFrame:
    """``(account_id, reason)`` for every account that may not seed a run."""
    return _screened(prior).where(F.col("reason").isNotNull()).select("account_id", "reason")


def valid_prior_scores(prior: DataFrame) -> DataFrame:
    """``(id, authority, hub, last_authority, last_hub)`` of the usable accounts."""
    return _screened(prior).where(F.col("reason").isNull()).select(
        F.col("account_id").alias("id"),
        F.col("s.authority").alias("authority"),
        F.col("s.hub").alias("hub"),
        F.col("s.last_authority").alias("last_authority"),
        F.col("s.last_hub").alias("last_hub"),
    )
