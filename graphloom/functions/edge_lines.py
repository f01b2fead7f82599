"""Column expressions for tab-separated edge-file lines.

A good line is at least two tab-separated fields whose first two are signed
decimal integers that fit in 64 bits; further fields (weights, notes) carry no
meaning.  The pattern is anchored with ``\\A`` and ``\\z`` rather than ``^`` and
``$`` because Java's ``$`` also matches before a trailing carriage return, and
Spark's cast would silently trim padding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole field holding an optionally signed run of ASCII digits.
INTEGER_FIELD = r"\A[+-]?[0-9]+\z"
# A line that is empty or holds only white space.
BLANK_LINE = r"\A\s*\z"

# Reasons a line is rejected, in the order they are tested.
REASONS = ("blank", "too_few_fields", "not_integer", "out_of_range")


def fields(line: Column) -> Column:
    """All tab-separated fields of a line, trailing empty fields kept."""
    return F.split(line, "\t", -1)


def field_id(line: Column, index: int) -> Column:
    """The ``index``-th field as BIGINT, or null unless it is a valid id."""
    f = F.get(fields(line), index)
    return F.when(f.rlike(INTEGER_FIELD), f.try_cast("bigint"))


def bad_line_reason(line: Column) -> Column:
    """Why a line is not a good edge line; null for a good line."""
    parts = fields(line)
    f0 = F.get(parts, 0)
    f1 = F.get(parts, 1)
    return (
        F.when(line.isNull() | line.rlike(BLANK_LINE), F.lit("blank"))
        .when(F.size(parts) < 2, F.lit("too_few_fields"))
        .when(~(f0.rlike(INTEGER_FIELD) & f1.rlike(INTEGER_FIELD)), F.lit("not_integer"))
        .when(f0.try_cast("bigint").isNull() | f1.try_cast("bigint").isNull(), F.lit("out_of_range"))
    )


def is_good_line(line: Column) -> Column:
    return bad_line_reason(line).isNull()


def checked_id(line: Column, index: int) -> Column:
    """The ``index``-th id of a line; evaluating it on a bad line fails the
    job with an error quoting the line, so the check cannot be pruned away
    from the value it guards."""
    return F.when(
        bad_line_reason(line).isNotNull(),
        F.raise_error(F.concat(F.lit("bad edge line: "), F.coalesce(line, F.lit("<null>")))),
    ).otherwise(field_id(line, index))
